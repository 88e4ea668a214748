WITH files AS (
    SELECT DISTINCT path, coalesce(size, 0) AS size,
           CASE WHEN contains(path, '/') THEN split_part(path, '/', 1) ELSE '.' END AS folder
    FROM storefiles
    WHERE NOT is_dir
)
SELECT false AS is_total, folder, count(*) AS files, sum(size)::BIGINT AS bytes FROM files GROUP BY folder
UNION ALL
SELECT true, '', count(*), coalesce(sum(size), 0)::BIGINT FROM files
