WITH $counted_posts
SELECT userid, username, count(*) AS posts, sum(chars)::BIGINT AS chars FROM counted_posts GROUP BY ALL
