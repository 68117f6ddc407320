SELECT table_name, column_name, rule_name, count(*) AS violations FROM {{broken_constraints}} GROUP BY ALL
