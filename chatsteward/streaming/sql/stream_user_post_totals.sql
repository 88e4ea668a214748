SELECT userid, posts, chars, max(tier) AS tier
FROM ($user_post_totals)
JOIN unnest([1, 10, 50, 100, 200, 500, 1000, 2000, 5000, 10000, 20000, 50000]) AS tiers(tier) ON tier <= posts
GROUP BY userid, posts, chars
