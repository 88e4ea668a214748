SELECT id, userid, channelid, createat, deleteat
FROM posts
WHERE nullif(deleteat, 0) < epoch_ms(TIMESTAMP '2025-02-24')
