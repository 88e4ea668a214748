WITH calendar AS (
    SELECT moment::DATE AS report_date, epoch_ms(moment) AS t
    FROM generate_series(TIMESTAMP '2020-02-16', TIMESTAMP '2025-03-10', INTERVAL 1 DAY) AS days(moment)
),
seen AS (
    SELECT report_date, userid, createat > t - 86400000 AS in_day, createat > t - 7 * 86400000 AS in_week,
           createat > epoch_ms(TIMESTAMP '2020-02-15') AS in_cutoff
    FROM calendar LEFT JOIN (SELECT * FROM posts WHERE deleteat = 0) ON createat <= t
)
SELECT report_date,
       count(DISTINCT userid) FILTER (in_day) AS day_authors, count(*) FILTER (in_day) AS day_posts,
       count(DISTINCT userid) FILTER (in_week) AS week_authors, count(*) FILTER (in_week) AS week_posts,
       count(DISTINCT userid) FILTER (in_cutoff) AS cutoff_authors, count(*) FILTER (in_cutoff) AS cutoff_posts
FROM seen
GROUP BY report_date
