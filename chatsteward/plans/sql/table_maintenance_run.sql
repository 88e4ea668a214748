WITH $rule_list,
$full_maintenance
SELECT step, rule, table_name, count(row_key) AS n_rows, true AS applied
FROM rule_list LEFT JOIN change_log USING (rule, table_name)
GROUP BY step, rule, table_name
