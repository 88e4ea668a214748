SELECT p.userid, p.category, p.name, p.value,
       CASE WHEN owner.id IS NULL THEN 'O20'
            WHEN category = 'direct_channel_show' AND partner.id IS NULL THEN 'O21'
            WHEN category = 'channel_approximate_view_time' AND channels.id IS NULL AND p.name <> '' THEN 'O22'
            WHEN category = 'favorite_channel' AND channels.id IS NULL THEN 'O23'
            WHEN category = 'flagged_post' AND posts.id IS NULL THEN 'O24'
       END AS rule
FROM preferences p
LEFT JOIN users owner ON owner.id = p.userid
LEFT JOIN users partner ON partner.id = p.name
LEFT JOIN channels ON channels.id = p.name
LEFT JOIN posts ON posts.id = p.name
WHERE rule IS NOT NULL
