SELECT id, users.username, roles, last_activity,
       CASE WHEN contains(roles, 'system_guest') AND last_activity < epoch_ms(TIMESTAMP '2024-12-09') THEN 'P3'
            WHEN last_activity < epoch_ms(TIMESTAMP '2021-03-10') THEN 'P5'
       END AS rule
FROM users JOIN ($user_last_activity) ON userid = id
WHERE rule IS NOT NULL
