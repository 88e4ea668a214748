WITH unverified AS ($unverified_user_purge),
verified AS (SELECT * FROM users ANTI JOIN unverified USING (id)),
reassigned AS (WITH users AS (FROM verified) FROM ($idle_author_reassignment)),
idle AS (WITH users AS (FROM verified) FROM ($idle_account_purge)),
assessed_channels AS (WITH users AS (FROM verified ANTI JOIN idle USING (id)) FROM ($channel_policy))
SELECT 'P1' AS rule, 'users' AS table_name, id, 'delete' AS action FROM unverified
UNION ALL SELECT rule, 'posts', id, 'update' FROM reassigned
UNION ALL SELECT rule, 'users', id, 'delete' FROM idle
UNION ALL SELECT rule, 'channels', id, CASE rule WHEN 'P6' THEN 'update' ELSE 'delete' END FROM assessed_channels
