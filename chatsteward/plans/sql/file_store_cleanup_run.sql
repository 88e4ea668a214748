WITH listed AS (SELECT DISTINCT path, is_dir, size, string_split(path, '/') AS names FROM storefiles),
kept_files AS (
    SELECT * FROM listed
    WHERE NOT is_dir
      AND (path IN ($referenced_files) OR starts_with(path, 'brand/') OR starts_with(path, 'plugins/'))
),
occupied AS (SELECT array_to_string(names[:n], '/') AS path FROM kept_files, range(1, len(names)) AS levels(n))
SELECT path, is_dir, size, len(names)::INT AS depth
FROM listed
WHERE CASE WHEN is_dir THEN path NOT IN (SELECT path FROM occupied) ELSE path NOT IN (SELECT path FROM kept_files) END
