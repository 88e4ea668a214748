SELECT userid, last_activity,
       CASE WHEN last_activity > epoch_ms(TIMESTAMP '2025-03-09') THEN 'day'
            WHEN last_activity > epoch_ms(TIMESTAMP '2025-03-03') THEN 'week'
            WHEN last_activity > epoch_ms(TIMESTAMP '2025-02-10') THEN 'month'
            WHEN last_activity IS NOT NULL THEN 'earlier'
            ELSE 'never'
       END AS seen_within
FROM ($user_last_activity)
