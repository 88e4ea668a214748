WITH heirs(rule, id, source_id) AS (
    SELECT 'C1', postid, postid FROM threads WHERE coalesce(threaddeleteat, 0) = 0
    UNION ALL
    SELECT 'C2', id, rootid FROM posts WHERE coalesce(deleteat, 0) = 0
)
SELECT heirs.*, deleteat FROM heirs JOIN posts ON posts.id = source_id WHERE deleteat <> 0
