SELECT userid, username, status_at, session_at, greatest(status_at, session_at, updateat) AS last_activity
FROM (
    SELECT id AS userid, username, updateat,
           (SELECT max(lastactivityat) FROM siderows s WHERE tablename = 'status' AND s.userid = u.id) AS status_at,
           (SELECT max(lastactivityat) FROM sessions s WHERE s.userid = u.id) AS session_at
    FROM users u
)
