WITH violations AS (
    SELECT 'schema' AS check_name, row_no, faulty_fields AS fields FROM {{flagged_snapshot}} WHERE invalid_schema
    UNION ALL
    SELECT 'timing', row_no, list_where(['created_at', 'resolved_at', 'updated_at'], [
        resolved_before_created OR updated_before_created,
        resolved_before_created OR resolved_before_updated,
        updated_before_created OR resolved_before_updated
    ])
    FROM {{timing_violations}}
)
SELECT check_name, row_number() OVER (PARTITION BY check_name ORDER BY row_no)::int AS sample_no, row_no, fields,
    count(*) OVER (PARTITION BY check_name) AS flagged_total
FROM violations
QUALIFY sample_no <= if(check_name = 'schema', 5, 3)
