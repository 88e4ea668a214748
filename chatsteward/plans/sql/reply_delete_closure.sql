WITH RECURSIVE deleted(id, source_id, distance, deleteat) AS (
    SELECT id, id, 0, deleteat FROM posts WHERE deleteat <> 0
    UNION ALL
    SELECT posts.id, source_id, distance + 1, deleted.deleteat
    FROM posts JOIN deleted ON rootid = deleted.id AND rootid <> ''
    WHERE coalesce(posts.deleteat, 0) = 0
)
SELECT * FROM deleted WHERE distance > 0
