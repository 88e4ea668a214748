WITH sightings AS (
    SELECT 1 AS position, userid, last_activity AS seen FROM ($user_last_activity)
    UNION ALL
    SELECT 2, userid, createat FROM posts
    UNION ALL
    SELECT CASE c.type WHEN 'O' THEN 3 WHEN 'P' THEN 4 ELSE 5 END, userid, createat
    FROM posts JOIN channels c ON c.id = channelid
    WHERE c.type IS NOT NULL
),
measures(position, measure) AS (
    VALUES (1, 'online'), (2, 'posted'), (3, 'posted in pubchan'), (4, 'posted in privchan'), (5, 'posted private')
)
SELECT position, measure,
       count(DISTINCT [userid]) FILTER (seen > epoch_ms(TIMESTAMP '2025-03-09')) AS day_users,
       count(DISTINCT [userid]) FILTER (seen > epoch_ms(TIMESTAMP '2025-03-03')) AS week_users,
       count(DISTINCT [userid]) FILTER (seen > epoch_ms(TIMESTAMP '2025-02-10')) AS month_users,
       count(DISTINCT [userid]) FILTER (seen > epoch_ms(TIMESTAMP '2020-02-15')) AS cutoff_users
FROM measures LEFT JOIN sightings USING (position)
GROUP BY position, measure
