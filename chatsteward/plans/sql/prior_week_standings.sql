WITH $counted_posts
SELECT userid, username, count(*) AS prior_posts, sum(chars)::BIGINT AS prior_chars,
       row_number() OVER (ORDER BY count(*) DESC, userid) AS prior_rank
FROM counted_posts
WHERE createat < epoch_ms(TIMESTAMP '2025-03-03') AND userid <> 'banned00000000000000000000'
GROUP BY userid, username
