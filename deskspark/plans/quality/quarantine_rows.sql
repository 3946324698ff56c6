SELECT row_no, ticket_id, list_where(
    ['schema', 'timing', 'business', 'missing'],
    [invalid_schema, invalid_timing, expected_category IS NOT NULL, missing_required]
) AS reasons
FROM {{flagged_snapshot}} LEFT JOIN (SELECT row_no, expected_category FROM {{category_rule_check}}) USING (row_no)
WHERE len(reasons) > 0
