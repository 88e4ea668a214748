-- What each distinct, non-null props text says. Values are JSON text; of a repeated key the last counts.
property_values AS (
    SELECT props, member.key, arg_max(member.value::VARCHAR, member.id) AS value
    FROM (SELECT DISTINCT props FROM posts),
         json_each(CASE WHEN json_valid(props) AND regexp_matches(props, '^\s*\{') THEN props END) AS member
    GROUP BY ALL
),
post_properties AS (
    SELECT props,
           count(*) FILTER (key = 'from_webhook' AND value = '"true"') > 0 AS from_webhook,
           count(*) FILTER (key = 'disable_group_highlight') > 0 AS has_unwanted_key,
           max(value) FILTER (key = 'userId') AS actor,
           max(value) FILTER (key = 'somecleaner_autodelete') AS lifetime
    FROM (SELECT DISTINCT props FROM posts WHERE props IS NOT NULL) LEFT JOIN property_values USING (props)
    GROUP BY props
)
