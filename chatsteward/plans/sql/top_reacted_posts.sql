WITH counts AS (SELECT postid, count(*) AS reactions FROM reactions GROUP BY postid),
ranked AS (
    SELECT postid, reactions, teamid, name, row_number() OVER (ORDER BY reactions DESC, postid)::INT AS rank
    FROM counts, posts, channels
    WHERE posts.id = postid AND channels.id = channelid
      AND channels.type = 'O' AND createat > epoch_ms(TIMESTAMP '2024-09-10')
)
SELECT postid, rank, team.name || '::' || ranked.name AS label,
       'https://chat.example/' || team.name || '/pl/' || postid AS url, reactions
FROM ranked JOIN teams AS team ON team.id = teamid
WHERE rank <= 30 AND team.name IS NOT NULL AND ranked.name IS NOT NULL
