WITH expected AS (
    SELECT list(field ORDER BY field) AS fields,
        list(field) FILTER (role <> 'target' OR field = 'category') AS training_fields
    FROM {{ticket_fields}}
), found AS (
    SELECT file_id, len(records) AS record_count,
        list_sort(list_distinct(flatten(list_transform(records, lambda r: json_keys(r))))) AS keys
    FROM {{readable_json_files}}
)
SELECT file_id, record_count,
    list_filter(fields, lambda name: NOT list_contains(keys, name)) AS missing_fields,
    list_filter(keys, lambda name: NOT list_contains(fields, name)) AS extra_fields,
    keys = fields AS schema_ok,
    list_has_all(keys, ['created_at', 'resolved_at', 'satisfaction_score', 'customer_sentiment'])
        AS metrics_ready,
    list_has_all(keys, training_fields) AS training_ready
FROM found, expected
