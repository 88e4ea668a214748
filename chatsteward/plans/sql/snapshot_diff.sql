WITH $full_maintenance,
recounted AS (WITH channels AS (FROM channels_3), posts AS (FROM posts_4) FROM ($channel_counter_rebuild)),
updates(table_name, id, changed_columns) AS (
    SELECT 'posts', id, concat_ws(',',
               if(id IN (SELECT row_key FROM change_log WHERE rule = 'C2' OR rule LIKE 'E%'), 'deleteat', NULL),
               if(id IN (SELECT row_key FROM change_log WHERE rule = 'C12'), 'props', NULL),
               if(was.updateat IS DISTINCT FROM kept.updateat, 'updateat', NULL),
               if(was.userid IS DISTINCT FROM kept.userid, 'userid', NULL))
    FROM posts was JOIN posts_4 kept USING (id)
    UNION ALL
    SELECT 'channels', id, concat_ws(',',
               if(was.creatorid IS DISTINCT FROM kept.creatorid, 'creatorid', NULL),
               if(times_changed AND was.lastpostat IS DISTINCT FROM r.lastpostat, 'lastpostat', NULL),
               if(times_changed AND was.lastrootpostat IS DISTINCT FROM r.lastrootpostat, 'lastrootpostat', NULL),
               if(counts_changed AND was.totalmsgcount IS DISTINCT FROM r.totalmsgcount, 'totalmsgcount', NULL),
               if(counts_changed AND was.totalmsgcountroot IS DISTINCT FROM r.totalmsgcountroot,
                  'totalmsgcountroot', NULL))
    FROM channels was JOIN channels_3 kept USING (id) LEFT JOIN recounted r USING (id)
)
SELECT table_name, id, 'updated' AS change, changed_columns FROM updates WHERE changed_columns <> ''
UNION ALL
SELECT table_name, row_key, 'deleted', ''
FROM change_log
WHERE action = 'delete' AND table_name IN ('users', 'channels', 'posts')
