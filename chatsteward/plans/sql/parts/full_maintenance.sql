-- All phases. change_log has one row per rule and row that it hit.
policy AS MATERIALIZED ($account_policy_run),
users_1 AS (FROM users WHERE id NOT IN (SELECT id FROM policy WHERE table_name = 'users')),
posts_1 AS (
    SELECT * REPLACE (
        if(id IN (SELECT id FROM policy WHERE table_name = 'posts'), 'placeholder000000000000000', userid) AS userid
    )
    FROM posts
),
channels_1 AS (
    SELECT * REPLACE (
        if(id IN (SELECT id FROM policy WHERE rule = 'P6'), 'placeholder000000000000000', creatorid) AS creatorid
    )
    FROM channels
    WHERE id NOT IN (SELECT id FROM policy WHERE rule IN ('P7', 'P8'))
),
$cleanup_phases,
notices AS (WITH posts AS (FROM posts_3) FROM ($system_message_expiry)),
outlived AS (WITH posts AS (FROM posts_3 ANTI JOIN notices USING (id)) FROM ($marked_message_expiry)),
expired(rule, id, moment) AS (SELECT 'E1', id, deleteat FROM notices UNION ALL SELECT rule, id, deleteat FROM outlived),
posts_4 AS MATERIALIZED (
    SELECT posts_3.* REPLACE (coalesce(moment, deleteat) AS deleteat, coalesce(moment, updateat) AS updateat)
    FROM posts_3 LEFT JOIN expired USING (id)
),
$repair_phase,
change_log(rule, table_name, row_key, action) AS MATERIALIZED (
    FROM policy
    UNION ALL SELECT *, 'delete' FROM removals
    UNION ALL SELECT rule, 'posts', id, 'update' FROM expired
    UNION ALL FROM repaired
)
