WITH recent AS (SELECT DISTINCT userid FROM posts WHERE createat > epoch_ms(TIMESTAMP '2025-02-07'))
SELECT id, username, email, updateat
FROM users ANTI JOIN recent ON userid = id OR userid IS NULL
WHERE NOT emailverified AND updateat < epoch_ms(TIMESTAMP '2025-02-07')
