SELECT 'winners' AS section, CASE award WHEN 'week_posts' THEN 1 ELSE 2 END AS line_no,
       format('**@{}** ({})', username, score) AS line
FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '-') FROM ($weekly_top_posters))
UNION ALL
SELECT 'table', rank::INT,
       format('|{} ({})|**``{}``**|{}|{}|{}|{}|{}|',
              rank, prior_rank, username, posts, chars, chars_per_post, posts_change, chars_change)
FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '-') FROM ($poster_leaderboard) AS board WHERE board.in_club)
