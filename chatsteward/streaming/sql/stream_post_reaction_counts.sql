SELECT postid, channelid, count(*) AS reactions,
       count(DISTINCT (r.userid, r.emojiname, r.createat, r.deleteat)) AS distinct_reactions,
       max(r.createat) AS last_reaction_at
FROM reactions r, posts, channels
WHERE posts.id = postid AND channels.id = channelid
  AND channels.type = 'O' AND posts.createat > epoch_ms(TIMESTAMP '2024-09-10')
GROUP BY postid, channelid
