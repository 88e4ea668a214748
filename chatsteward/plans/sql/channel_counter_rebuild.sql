WITH classified AS (
    SELECT channelid, createat, coalesce(rootid, '') = '' AS is_root,
           originalid = '' AND NOT regexp_matches(type, '(?s)^system.') AS is_tallied
    FROM posts
),
actual AS (
    SELECT id, count(*) FILTER (is_tallied) AS messages, count(*) FILTER (is_tallied AND is_root) AS roots,
           coalesce(max(createat), 0) AS last_post, coalesce(max(createat) FILTER (is_root), 0) AS last_root
    FROM channels LEFT JOIN classified ON channelid = id
    GROUP BY id
),
compared AS (
    SELECT *, (totalmsgcount = messages AND totalmsgcountroot = roots) IS NOT TRUE AS counts_changed,
           (lastpostat > last_post OR lastrootpostat > last_root) IS TRUE AS times_changed
    FROM channels JOIN actual USING (id)
)
SELECT id, messages AS totalmsgcount, roots AS totalmsgcountroot,
       if(times_changed, last_post, lastpostat) AS lastpostat,
       if(times_changed, last_root, lastrootpostat) AS lastrootpostat, counts_changed, times_changed
FROM compared
WHERE counts_changed OR times_changed
