WITH $held_files,
recorded AS (SELECT id AS fileid, unnest([path, thumbnailpath, previewpath]) AS path FROM fileinfo),
paths AS (
    SELECT channelid, path, coalesce(size, 0) AS size, bool_or(live) AS live
    FROM held_files JOIN recorded USING (fileid) JOIN storefiles USING (path)
    WHERE NOT is_dir
    GROUP BY ALL
)
SELECT channelid, teamid, count(*) AS files, sum(size)::BIGINT AS bytes,
       coalesce(sum(size) FILTER (NOT live), 0)::BIGINT AS deleted_bytes
FROM paths JOIN channels ON id = channelid
GROUP BY channelid, teamid
