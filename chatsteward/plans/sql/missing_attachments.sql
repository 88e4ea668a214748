WITH $held_files,
named AS (
    SELECT id AS fileid, unnest(['path', 'thumbnailpath', 'previewpath']) AS kind,
           unnest([path, thumbnailpath, previewpath]) AS path
    FROM fileinfo
)
SELECT *, (SELECT count(*) FROM held_files WHERE live AND held_files.fileid = named.fileid) AS live_posts
FROM named
WHERE path <> '' AND path NOT IN (SELECT path FROM storefiles WHERE NOT is_dir)
