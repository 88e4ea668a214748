WITH homeless AS (
    SELECT * FROM posts WHERE channelid <> ALL (SELECT id FROM channels) OR userid <> ALL (SELECT id FROM users)
),
remaining AS (SELECT * FROM posts ANTI JOIN homeless USING (id))
SELECT id, 'O4' AS rule, channelid, userid, rootid FROM homeless
UNION ALL
SELECT id, 'O5', channelid, userid, rootid
FROM remaining reply ANTI JOIN remaining parent ON parent.id = reply.rootid
WHERE rootid <> ''
