WITH $post_lifetimes
SELECT id, min(days) AS lifetime_days, createat + 86400000::BIGINT * min(days) AS due_at,
       due_at < epoch_ms(TIMESTAMP '2025-03-10') AS overdue
FROM post_lifetimes
GROUP BY id, createat
