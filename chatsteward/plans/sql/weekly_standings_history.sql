WITH $counted_posts
SELECT moment::DATE AS monday,
       row_number() OVER (PARTITION BY moment ORDER BY count(*) DESC, userid)::INT AS rank,
       userid, count(*) AS posts, count(*) FILTER (createat > epoch_ms(moment - INTERVAL 7 DAY)) AS week_posts
FROM generate_series(TIMESTAMP '2020-02-17', TIMESTAMP '2025-03-10', INTERVAL 7 DAY) AS mondays(moment)
JOIN counted_posts ON createat <= epoch_ms(moment)
WHERE userid NOT IN ('banned00000000000000000000', 'ignored0000000000000000000')
GROUP BY moment, userid
QUALIFY rank <= 10
