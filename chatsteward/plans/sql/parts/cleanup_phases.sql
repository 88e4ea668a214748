-- Retention, purge and orphans, starting from users_1, channels_1 and posts_1. Each step's definition is
-- evaluated with the earlier steps' results standing in for the tables.
retired AS ($history_retention),
purged_posts AS (WITH posts AS (FROM posts_1) FROM ($deleted_post_purge)),
purged AS (WITH channels AS (FROM channels_1) FROM ($soft_deleted_row_purge)),
purges(rule, table_name, row_key) AS (
    SELECT rule, table_name, rowno::VARCHAR FROM retired
    UNION ALL SELECT 'D1', 'posts', id FROM purged_posts
    UNION ALL SELECT rule, table_name, row_key FROM purged
),
reactions_2 AS (FROM reactions WHERE coalesce(deleteat, 0) = 0),
siderows_2 AS (FROM siderows ANTI JOIN purges ON table_name = tablename AND row_key = rowno::VARCHAR),
orphaned AS (
    WITH users AS (FROM users_1), reactions AS (FROM reactions_2), siderows AS (FROM siderows_2),
         channels AS (FROM channels_1 ANTI JOIN purges ON table_name = 'channels' AND row_key = id),
         posts AS (FROM posts_1 ANTI JOIN purged_posts USING (id))
    FROM ($orphan_cascade_run)
),
removals AS MATERIALIZED (FROM purges UNION ALL FROM orphaned),
posts_3 AS (FROM posts_1 ANTI JOIN removals ON table_name = 'posts' AND row_key = id),
channels_3 AS (FROM channels_1 ANTI JOIN removals ON table_name = 'channels' AND row_key = id),
threads_3 AS (FROM threads ANTI JOIN removals ON table_name = 'threads' AND row_key = postid),
members_3 AS (
    FROM channelmembers ANTI JOIN removals ON table_name = 'channelmembers' AND row_key = channelid || '/' || userid
),
preferences_3 AS (
    FROM preferences
    ANTI JOIN removals ON table_name = 'preferences' AND row_key = concat_ws('/', userid, category, name)
),
siderows_3 AS (FROM siderows ANTI JOIN removals ON table_name = tablename AND row_key = rowno::VARCHAR)
