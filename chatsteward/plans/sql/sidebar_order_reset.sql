WITH main AS (SELECT * FROM siderows WHERE tablename = 'sidebarcategories' AND type = 'channels')
SELECT rowno, 'C13' AS rule, id AS categoryid, sorting AS old_sorting FROM main WHERE sorting <> ''
UNION ALL
SELECT rowno, 'C14', categoryid, NULL
FROM siderows placed SEMI JOIN main ON main.id = placed.categoryid
WHERE tablename = 'sidebarchannels'
