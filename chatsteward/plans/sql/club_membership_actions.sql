WITH assessed AS (
    SELECT userid, posts, posts >= 2000 AND userid <> 'banned00000000000000000000' AS qualifies
    FROM ($user_post_totals)
    WHERE userid <> 'ignored0000000000000000000'
),
actions(qualifies, seq, action, target_id) AS (
    VALUES (true, 1, 'add_to_team', 'campus00000000000000000000'),
           (true, 2, 'add_to_channel', 'club0000000000000000000000'),
           (true, 3, 'grant_user_and_admin', 'club0000000000000000000000'),
           (false, 1, 'remove_from_channel', 'club0000000000000000000000')
)
SELECT userid, seq, action, target_id, posts FROM assessed JOIN actions USING (qualifies)
