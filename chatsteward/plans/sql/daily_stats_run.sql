SELECT 'channel_activity' AS report, position::INT AS line_no, '``AUTODELETE-WEEK``' AS marker,
       CASE WHEN channelid IS NULL
            THEN format('||**Totals**|**{}**||**{}**||**{}**||**{}**||',
                        cutoff_posts, month_posts, week_posts, day_posts)
            ELSE concat_ws('|', '', label, cutoff_posts, cutoff_authors, month_posts, month_authors,
                           week_posts, week_authors, day_posts, day_authors, '')
       END AS line
FROM ($channel_activity_totals)
UNION ALL
SELECT 'user_activity', position, '``AUTODELETE-WEEK``',
       concat_ws('|', '', measure, day_users, week_users, month_users, cutoff_users, '')
FROM ($user_activity_counts)
