WITH categories AS (
    SELECT rowno, id, teamid <> ALL (SELECT id FROM teams) OR userid <> ALL (SELECT id FROM users) AS orphaned
    FROM siderows
    WHERE tablename = 'sidebarcategories'
)
SELECT 'O15' AS rule, tablename AS table_name, rowno::VARCHAR AS row_key
FROM siderows
WHERE tablename = 'status' AND userid <> ALL (SELECT id FROM users)
UNION ALL
SELECT 'O16', 'sidebarcategories', rowno::VARCHAR FROM categories WHERE orphaned
UNION ALL
SELECT 'O17', tablename, rowno::VARCHAR
FROM siderows
WHERE tablename = 'sidebarchannels'
  AND (channelid <> ALL (SELECT id FROM channels)
       OR categoryid <> ALL (SELECT id FROM categories WHERE orphaned IS NOT TRUE))
UNION ALL
SELECT 'O18', 'sessions', id FROM sessions WHERE userid <> ALL (SELECT id FROM users)
