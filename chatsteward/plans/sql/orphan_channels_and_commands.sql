SELECT 'O1' AS rule, tablename AS table_name, rowno::VARCHAR AS row_key, teamid
FROM siderows
WHERE tablename = 'commands' AND teamid <> ALL (SELECT id FROM teams)
UNION ALL
SELECT * FROM (
    SELECT CASE WHEN coalesce(teamid, '?') <> '' AND teamid <> ALL (SELECT id FROM teams) THEN 'O2'
                WHEN type = 'P' AND NOT EXISTS (FROM channelmembers WHERE channelid = id) THEN 'O3'
           END AS rule,
           'channels', id, teamid
    FROM channels
)
WHERE rule IS NOT NULL
