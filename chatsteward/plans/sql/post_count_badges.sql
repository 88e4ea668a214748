WITH medals AS (SELECT userid, 'medal_' || rank AS medal FROM ($poster_leaderboard) WHERE in_club AND rank <= 3),
tiers(tier) AS (SELECT unnest([1, 10, 50, 100, 200, 500, 1000, 2000, 5000, 10000, 20000, 50000]))
SELECT userid, posts, coalesce(max(medal), 'tier_' || max(tier)) AS badge
FROM ($user_post_totals) LEFT JOIN medals USING (userid) JOIN tiers ON tier <= posts
WHERE userid <> 'ignored0000000000000000000' AND (userid <> 'banned00000000000000000000' OR tier <= 1000)
GROUP BY userid, posts
