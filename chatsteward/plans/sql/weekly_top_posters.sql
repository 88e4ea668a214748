WITH $counted_posts,
week AS (
    SELECT userid, username, count(*) AS week_posts, sum(chars)::BIGINT AS week_chars
    FROM counted_posts
    WHERE createat > epoch_ms(TIMESTAMP '2025-03-03') AND userid <> 'banned00000000000000000000'
    GROUP BY ALL
)
SELECT award, userid, username, score
FROM week UNPIVOT INCLUDE NULLS (score FOR award IN (week_posts, week_chars))
QUALIFY row_number() OVER (PARTITION BY award ORDER BY score DESC NULLS FIRST, userid) = 1
