SELECT report, line_no, 'daily' AS destination, marker, line FROM ($daily_stats_run)
UNION ALL
SELECT 'top_reacted_posts', row_number() OVER (ORDER BY rank)::INT, 'weekly', '``AUTODELETE-MONTH``',
       format('|[{}]({})|{}|', label, url, reactions)
FROM ($top_reacted_posts)
