WITH $public_posts
SELECT channelid, epoch_ms(createat)::DATE AS post_date, count(*) AS posts, count(DISTINCT userid) AS authors
FROM public_posts
GROUP BY ALL
