WITH kept AS (SELECT postid FROM threads JOIN posts ON id = postid WHERE coalesce(replycount, 1) <> 0)
SELECT 'O6' AS rule, 'threads' AS table_name, postid AS row_key, postid FROM threads ANTI JOIN kept USING (postid)
UNION ALL
SELECT 'O7', tablename, rowno::VARCHAR, postid
FROM siderows
WHERE tablename = 'threadmemberships'
  AND (postid <> ALL (SELECT postid FROM kept) OR userid <> ALL (SELECT id FROM users))
