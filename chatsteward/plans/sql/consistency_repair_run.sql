WITH $post_properties,
rebuilt AS ($channel_counter_rebuild),
rebuilt_channels AS (FROM rebuilt UNION ALL BY NAME FROM channels ANTI JOIN rebuilt USING (id)),
clamped AS (WITH channels AS (FROM rebuilt_channels) FROM ($member_counter_clamp)),
repairs(rule, table_name, row_key) AS (
    SELECT rule, if(rule = 'C1', 'threads', 'posts'), id FROM ($thread_delete_propagation)
    UNION ALL SELECT 'C3', 'threads', postid FROM ($thread_summary_rebuild)
    UNION ALL SELECT 'C4', 'channels', id FROM rebuilt WHERE counts_changed
    UNION ALL SELECT 'C5', 'channels', id FROM rebuilt WHERE times_changed
    UNION ALL SELECT unnest(string_split(rules, ',')), 'channelmembers', channelid || '/' || userid FROM clamped
    UNION ALL SELECT 'C9', 'publicchannels', id FROM ($public_channel_refresh)
    UNION ALL
    SELECT 'C10', 'preferences', concat_ws('/', userid, category, name) FROM ($misfiled_preference_purge)
    UNION ALL SELECT 'C11', 'channelmembers', channelid || '/' || userid FROM ($former_guest_promotion)
    UNION ALL SELECT 'C12', 'posts', id FROM posts JOIN post_properties USING (props) WHERE has_unwanted_key
    UNION ALL
    SELECT rule, if(rule = 'C13', 'sidebarcategories', 'sidebarchannels'), rowno::VARCHAR
    FROM ($sidebar_order_reset)
)
SELECT *, CASE WHEN rule = 'C9' THEN 'insert' WHEN rule IN ('C10', 'C14') THEN 'delete' ELSE 'update' END AS action
FROM repairs
