WITH $full_maintenance,
records AS (FROM fileinfo ANTI JOIN removals ON table_name = 'fileinfo' AND row_key = id),
swept AS (
    WITH fileinfo AS (FROM records), users AS (FROM users_1), siderows AS (FROM siderows_3)
    FROM ($file_store_cleanup_run)
),
store AS (SELECT DISTINCT path, is_dir, size, path NOT IN (SELECT path FROM swept) AS stays FROM storefiles),
net AS (
    SELECT table_name, count(*) FILTER (action = 'delete') AS deleted, count(*) FILTER (action = 'insert') AS inserted
    FROM change_log
    GROUP BY table_name
)
SELECT table_name AS item, n_rows AS n_before,
       if(table_name = 'publicchannels', coalesce(inserted, 0), n_rows - coalesce(deleted, 0)) AS n_after
FROM ($snapshot_import) LEFT JOIN net USING (table_name)
WHERE table_name <> 'unknown'
UNION ALL SELECT 'store_files', count(*), count(*) FILTER (stays) FROM store WHERE NOT is_dir
UNION ALL SELECT 'store_directories', count(*), count(*) FILTER (stays) FROM store WHERE is_dir
UNION ALL
SELECT 'store_bytes', coalesce(sum(size), 0)::BIGINT, coalesce(sum(size) FILTER (stays), 0)::BIGINT
FROM store
WHERE NOT is_dir
