SELECT rowno, rule, table_name, aged_at
FROM siderows, LATERAL (VALUES
    ('R1', 'audits', createat),
    ('R2', 'jobs', CASE status WHEN 'success' THEN createat END),
    ('R3', 'linkmetadata', "timestamp"),
    ('R4', 'channelmemberhistory', leavetime)
) AS rules(rule, table_name, aged_at)
WHERE tablename = table_name AND aged_at < epoch_ms(TIMESTAMP '2025-02-07')
