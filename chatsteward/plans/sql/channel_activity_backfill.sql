WITH $public_posts,
calendar AS (
    SELECT moment::DATE AS report_date, epoch_ms(moment) AS t, epoch_ms(moment - INTERVAL 1 MONTH) AS month_start
    FROM generate_series(TIMESTAMP '2020-02-16', TIMESTAMP '2025-03-10', INTERVAL 1 DAY) AS days(moment)
),
seen AS (
    SELECT report_date, channelid, userid, createat > t - 86400000 AS in_day, createat > t - 7 * 86400000 AS in_week
    FROM calendar JOIN public_posts ON createat > month_start AND createat <= t
)
SELECT report_date, channelid,
       count(*) FILTER (in_day) AS day_posts, count(DISTINCT userid) FILTER (in_day) AS day_authors,
       count(*) FILTER (in_week) AS week_posts, count(DISTINCT userid) FILTER (in_week) AS week_authors,
       count(*) AS month_posts, count(DISTINCT userid) AS month_authors
FROM seen
GROUP BY report_date, channelid
HAVING bool_or(in_week)
