WITH $public_posts,
windowed AS (
    SELECT *,
           createat > epoch_ms(TIMESTAMP '2025-02-10') AS in_month,
           createat > epoch_ms(TIMESTAMP '2025-03-03') AS in_week,
           createat > epoch_ms(TIMESTAMP '2025-03-09') AS in_day
    FROM public_posts
    WHERE createat > epoch_ms(TIMESTAMP '2020-02-15')
)
SELECT channelid, label, row_number() OVER (ORDER BY count(*) DESC, channelid) AS position,
       count(*) AS cutoff_posts, count(DISTINCT userid) AS cutoff_authors,
       count(*) FILTER (in_month) AS month_posts, count(DISTINCT userid) FILTER (in_month) AS month_authors,
       count(*) FILTER (in_week) AS week_posts, count(DISTINCT userid) FILTER (in_week) AS week_authors,
       count(*) FILTER (in_day) AS day_posts, count(DISTINCT userid) FILTER (in_day) AS day_authors
FROM windowed
GROUP BY channelid, label
