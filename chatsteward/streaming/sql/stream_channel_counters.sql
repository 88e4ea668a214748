WITH classified AS (
    SELECT channelid, createat, coalesce(rootid, '') = '' AS is_root,
           originalid = '' AND NOT regexp_matches(type, '(?s)^system.') AS is_tallied
    FROM posts
    WHERE channelid IS NOT NULL
)
SELECT channelid, count(*) FILTER (is_tallied) AS totalmsgcount,
       count(*) FILTER (is_tallied AND is_root) AS totalmsgcountroot,
       coalesce(max(createat), 0) AS lastpostat, coalesce(max(createat) FILTER (is_root), 0) AS lastrootpostat
FROM classified
GROUP BY channelid
