SELECT userid, totals.username, row_number() OVER (ORDER BY posts DESC, userid) AS rank, prior_rank,
       posts >= 2000 AS in_club, posts, chars, round_even(chars / posts, 0)::BIGINT AS chars_per_post,
       posts - coalesce(prior_posts, 0) AS posts_change, chars - coalesce(prior_chars, 0) AS chars_change
FROM ($user_post_totals) AS totals LEFT JOIN ($prior_week_standings) USING (userid)
WHERE userid NOT IN ('banned00000000000000000000', 'ignored0000000000000000000')
