WITH lost_channels AS ($orphan_channels_and_commands),
kept_channels AS (FROM channels ANTI JOIN lost_channels ON table_name = 'channels' AND row_key = id),
lost_posts AS (WITH channels AS (FROM kept_channels) FROM ($orphan_posts)),
kept_posts AS (FROM posts ANTI JOIN lost_posts USING (id))
SELECT rule, table_name, row_key FROM lost_channels
UNION ALL
SELECT rule, 'posts', id FROM lost_posts
UNION ALL
FROM (
    WITH channels AS (FROM kept_channels), posts AS (FROM kept_posts)
    SELECT rule, table_name, row_key FROM ($orphan_threads)
    UNION ALL
    SELECT rule, table_name, coalesce(rowno::VARCHAR, concat(postid, '/', userid, '/', emojiname))
    FROM ($orphan_reactions_and_marks)
    UNION ALL SELECT rule, table_name, row_key FROM ($orphan_memberships)
    UNION ALL SELECT rule, table_name, row_key FROM ($orphan_user_state)
    UNION ALL SELECT 'O19', 'fileinfo', id FROM ($orphan_file_records)
    UNION ALL SELECT rule, 'preferences', concat_ws('/', userid, category, name) FROM ($orphan_preferences)
)
