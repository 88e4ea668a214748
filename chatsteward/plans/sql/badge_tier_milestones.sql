WITH $counted_posts
SELECT userid, row_number() OVER (PARTITION BY userid ORDER BY createat, id)::INT AS tier,
       id AS postid, createat AS reached_at
FROM counted_posts
WHERE createat IS NOT NULL
QUALIFY tier IN (1, 10, 50, 100, 200, 500, 1000, 2000, 5000, 10000, 20000, 50000)
