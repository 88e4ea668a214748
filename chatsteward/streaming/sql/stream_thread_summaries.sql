SELECT rootid AS postid, count(*) AS replycount, list_sort(list_distinct(list(userid))) AS participants,
       max(createat) AS last_reply_at
FROM posts
WHERE rootid <> ''
GROUP BY rootid
