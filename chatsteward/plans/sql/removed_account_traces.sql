WITH $side_tables,
$full_maintenance,
removed AS (SELECT row_key AS userid, rule FROM change_log WHERE table_name = 'users'),
rebuilt AS (WITH posts AS (FROM posts_4), threads AS (FROM threads_3) FROM ($thread_summary_rebuild)),
records AS (FROM fileinfo ANTI JOIN removals ON table_name = 'fileinfo' AND row_key = id),
swept AS (
    WITH fileinfo AS (FROM records), users AS (FROM users_1), siderows AS (FROM siderows_3)
    FROM ($file_store_cleanup_run)
),
-- Each remaining row as JSON, so that the text columns of all tables can be searched alike.
remaining(table_name, row_key, fields) AS (
    SELECT 'posts', id, to_json(post) FROM (
        SELECT * REPLACE (
            CASE WHEN id IN (SELECT row_key FROM change_log WHERE rule = 'C12')
                 THEN json_merge_patch(props, '{"disable_group_highlight":null}')::VARCHAR ELSE props END AS props
        )
        FROM posts_4
    ) post
    UNION ALL
    SELECT 'threads', postid, json_object(
        'postid', postid, 'participants', coalesce(to_json(rebuilt.participants)::VARCHAR, threads_3.participants)
    )
    FROM threads_3 LEFT JOIN rebuilt USING (postid)
    UNION ALL
    SELECT 'reactions', concat(postid, '/', userid, '/', emojiname), to_json(reactions_2)
    FROM reactions_2
    WHERE (postid NOT IN (SELECT id FROM posts_4) OR userid NOT IN (SELECT id FROM users_1)) IS NOT TRUE
    UNION ALL SELECT 'users', id, to_json(users_1) FROM users_1
    UNION ALL SELECT 'sessions', id, to_json(sessions) FROM sessions
    UNION ALL SELECT 'teams', id, to_json(teams) FROM teams
    UNION ALL SELECT 'channels', id, to_json(channels_3) FROM channels_3
    UNION ALL SELECT 'channelmembers', channelid || '/' || userid, to_json(members_3) FROM members_3
    UNION ALL SELECT 'preferences', concat_ws('/', userid, category, name), to_json(preferences) FROM preferences
    UNION ALL SELECT 'fileinfo', id, to_json(records) FROM records
    UNION ALL
    SELECT tablename, rowno::VARCHAR, json_merge_patch(to_json(siderows), '{"tablename":null}')
    FROM siderows
    WHERE tablename IN (FROM side_tables) AND tablename <> 'publicchannels'
    UNION ALL
    SELECT 'publicchannels', id, to_json(struct_pack(id, teamid, displayname, name, header, purpose))
    FROM channels_3
    WHERE type = 'O'
    UNION ALL SELECT 'storefiles', path, json_object('path', path) FROM storefiles ANTI JOIN swept USING (path)
),
texts AS (
    SELECT table_name, row_key, field.key AS column_name, field.value ->> '$' AS value
    FROM (
        FROM remaining
        ANTI JOIN (FROM change_log WHERE action = 'delete' AND table_name <> 'reactions') USING (table_name, row_key)
    ), json_each(fields) AS field
    WHERE field.type = 'VARCHAR'
),
named AS (SELECT *, unnest(list_append(regexp_extract_all(value, '[A-Za-z0-9]+'), value)) AS userid FROM texts)
SELECT DISTINCT userid, rule, table_name, column_name, row_key FROM named JOIN removed USING (userid) WHERE userid <> ''
