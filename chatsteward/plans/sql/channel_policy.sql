WITH assessed AS (
    SELECT c.*, c.creatorid <> '' AND users.id IS NULL AS inherited,
           (SELECT count(*) FROM channelmembers WHERE channelid = c.id) AS members
    FROM channels c LEFT JOIN users ON users.id = c.creatorid
),
reassigned AS (
    SELECT * REPLACE (CASE WHEN inherited THEN 'placeholder000000000000000' ELSE creatorid END AS creatorid)
    FROM assessed
)
SELECT rule, id, teamid, type, name, creatorid
FROM reassigned, LATERAL (VALUES
    ('P6', inherited),
    ('P7', coalesce(type, '') <> 'O' AND members <= 1
           AND lastpostat < epoch_ms(TIMESTAMP '2024-03-10') AND updateat < epoch_ms(TIMESTAMP '2024-03-10')),
    ('P8', type = 'O' AND teamid = 'managed0000000000000000000'
           AND creatorid <> '' AND creatorid <> 'housebot000000000000000000')
) AS rules(rule, hits)
WHERE hits
