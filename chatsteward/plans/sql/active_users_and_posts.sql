WITH periods(period, start) AS (
    VALUES ('day', TIMESTAMP '2025-03-09'), ('week', TIMESTAMP '2025-03-03'), ('cutoff', TIMESTAMP '2020-02-15')
)
SELECT period, count(DISTINCT userid) AS authors, count(id) AS posts
FROM periods LEFT JOIN (SELECT * FROM posts WHERE deleteat = 0) ON createat > epoch_ms(start)
GROUP BY period
