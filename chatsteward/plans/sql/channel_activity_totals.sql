WITH listed AS (
    SELECT row_number() OVER (ORDER BY activity.position) AS position, * EXCLUDE (position)
    FROM ($channel_activity) AS activity
    WHERE cutoff_posts >= 3 AND contains(label, 'campus|')
)
SELECT * FROM listed
UNION ALL BY NAME
SELECT count(*) + 1 AS position, 'Totals' AS label, coalesce(sum(COLUMNS('_posts')), 0)::BIGINT FROM listed
