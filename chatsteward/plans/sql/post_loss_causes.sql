WITH $full_maintenance,
deletions AS (
    SELECT table_name AS cause_table, row_key AS cause_id, rule AS cause_rule
    FROM change_log
    WHERE rule IN ('P1', 'P3', 'P5', 'P7', 'P8', 'D1', 'D3', 'O2', 'O3')
),
surviving_channels AS (
    SELECT id FROM channels EXCEPT SELECT cause_id FROM deletions WHERE cause_table = 'channels'
),
lost_posts AS (
    SELECT id, rule, coalesce(deleteat, 0) = 0 AS was_live, rootid, channelid,
           channelid NOT IN (FROM surviving_channels) AS channel_dangles,
           if(id IN (SELECT row_key FROM change_log WHERE rule IN ('P2', 'P4')), 'placeholder000000000000000', userid)
               AS author
    FROM change_log JOIN posts ON id = row_key
    WHERE rule IN ('D1', 'O4', 'O5')
),
direct_losses AS (
    SELECT id, rule, was_live,
           CASE WHEN rule = 'D1' THEN 'posts' WHEN channel_dangles THEN 'channels' ELSE 'users' END AS cause_table,
           CASE WHEN rule = 'D1' THEN id WHEN channel_dangles THEN channelid ELSE author END AS cause_id
    FROM lost_posts
    WHERE rule <> 'O5'
),
all_losses AS (
    FROM direct_losses
    UNION ALL
    SELECT reply.id, reply.rule, reply.was_live, coalesce(root.cause_table, 'posts'),
           if(root.id IS NULL, reply.rootid, root.cause_id)
    FROM lost_posts reply LEFT JOIN direct_losses root ON root.id = reply.rootid
    WHERE reply.rule = 'O5'
)
SELECT id, rule, was_live, cause_table, cause_id, coalesce(cause_rule, 'absent') AS cause_rule
FROM all_losses LEFT JOIN deletions USING (cause_table, cause_id)
