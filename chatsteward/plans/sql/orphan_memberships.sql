WITH memberships(rule, table_name, row_key, userid, lost_place) AS (
    SELECT 'O11', 'channelmembers', channelid || '/' || userid, userid, channelid <> ALL (SELECT id FROM channels)
    FROM channelmembers
    UNION ALL
    SELECT 'O12', tablename, rowno::VARCHAR, userid, channelid <> ALL (SELECT id FROM channels)
    FROM siderows
    WHERE tablename = 'channelmemberhistory'
    UNION ALL
    SELECT 'O13', tablename, rowno::VARCHAR, userid, false FROM siderows WHERE tablename = 'teammembers'
    UNION ALL
    SELECT 'O14', tablename, rowno::VARCHAR, userid,
           groupid <> ALL (SELECT id FROM siderows WHERE tablename = 'usergroups')
    FROM siderows
    WHERE tablename = 'groupmembers'
)
SELECT rule, table_name, row_key, userid FROM memberships WHERE lost_place OR userid <> ALL (SELECT id FROM users)
