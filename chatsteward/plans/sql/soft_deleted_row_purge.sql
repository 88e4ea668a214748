WITH rules(rule, table_name) AS (
    VALUES ('D2', 'drafts'), ('D3', 'channels'), ('D4', 'emoji'), ('D5', 'reactions'), ('D6', 'teammembers'),
           ('D7', 'usergroups'), ('D8', 'groupmembers'), ('D9', 'commands'), ('D10', 'outgoingwebhooks'),
           ('D11', 'incomingwebhooks')
),
candidates(table_name, row_key, deleteat, is_void) AS (
    SELECT 'channels', id, deleteat, false FROM channels
    UNION ALL
    SELECT 'reactions', concat(postid, '/', userid, '/', emojiname), deleteat, false FROM reactions
    UNION ALL
    SELECT tablename, rowno::VARCHAR, deleteat,
           CASE tablename
               WHEN 'drafts' THEN message = ''
               WHEN 'teammembers' THEN NOT schemeuser AND NOT schemeadmin AND NOT schemeguest
           END
    FROM siderows
)
SELECT rule, table_name, row_key, deleteat
FROM rules JOIN candidates USING (table_name)
WHERE deleteat <> 0 OR is_void
