WITH RECURSIVE removed(id, round, lost_rootid) AS (
    SELECT reply.id, 1, reply.rootid
    FROM posts reply ANTI JOIN posts parent ON parent.id = reply.rootid
    WHERE reply.rootid <> ''
    UNION ALL
    SELECT posts.id, round + 1, lost_rootid FROM posts JOIN removed ON rootid = removed.id AND rootid <> ''
)
SELECT * FROM removed
