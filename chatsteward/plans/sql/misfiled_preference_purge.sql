SELECT userid, category, preferences.name, type AS channel_type
FROM preferences JOIN channels ON id = preferences.name
WHERE category = 'group_channel_show' AND type <> 'G' AND type <> 'D'
