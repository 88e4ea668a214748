WITH $rule_list,
users_1 AS (FROM users), channels_1 AS (FROM channels), posts_1 AS (FROM posts),
$cleanup_phases,
posts_4 AS (FROM posts_3),
$repair_phase,
hits AS (
    SELECT rule AS hit FROM ($account_policy_run)
    UNION ALL SELECT rule FROM removals
    UNION ALL SELECT rule FROM repaired
)
SELECT step, rule, table_name, count(hit) AS n_rows, prefix <> 'P' AS applied
FROM rule_list LEFT JOIN hits ON hit = rule
WHERE prefix <> 'E'
GROUP BY step, rule, table_name, prefix
