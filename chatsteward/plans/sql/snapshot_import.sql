WITH $side_tables
SELECT table_name, count(rowno) AS n_rows FROM side_tables LEFT JOIN siderows ON tablename = table_name GROUP BY ALL
UNION ALL SELECT 'unknown', count(*) FROM siderows ANTI JOIN side_tables ON tablename = table_name
UNION ALL SELECT 'posts', count(*) FROM posts
UNION ALL SELECT 'reactions', count(*) FROM reactions
UNION ALL SELECT 'threads', count(*) FROM threads
UNION ALL SELECT 'users', count(*) FROM users
UNION ALL SELECT 'sessions', count(*) FROM sessions
UNION ALL SELECT 'teams', count(*) FROM teams
UNION ALL SELECT 'channels', count(*) FROM channels
UNION ALL SELECT 'channelmembers', count(*) FROM channelmembers
UNION ALL SELECT 'preferences', count(*) FROM preferences
UNION ALL SELECT 'fileinfo', count(*) FROM fileinfo
