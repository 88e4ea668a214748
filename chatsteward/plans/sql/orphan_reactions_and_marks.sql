WITH marks(rule, table_name, rowno, postid, userid, emojiname) AS (
    SELECT 'O8', 'reactions', NULL::BIGINT, postid, userid, emojiname FROM reactions
    UNION ALL
    SELECT 'O9', tablename, rowno, postid, userid, NULL FROM siderows WHERE tablename = 'postspriority'
    UNION ALL
    SELECT 'O10', tablename, rowno, postid, userid, NULL FROM siderows WHERE tablename = 'postacknowledgements'
)
SELECT * FROM marks
WHERE postid <> ALL (SELECT id FROM posts) OR (rule <> 'O9' AND userid <> ALL (SELECT id FROM users))
