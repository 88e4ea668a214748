WITH $post_lifetimes
SELECT id, min(rule) AS rule, epoch_ms(TIMESTAMP '2025-03-10') AS deleteat, epoch_ms(TIMESTAMP '2025-03-10') AS updateat
FROM post_lifetimes
WHERE createat < epoch_ms(TIMESTAMP '2025-03-10' - to_days(days))
GROUP BY id
