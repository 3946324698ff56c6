-- One row per raw record, with some of its typed fields and its quality flags.
SELECT file_id, record_no, landed_at,
    max(text) FILTER (field = 'ticket_id' AND readable) AS ticket_id,
    max(moment) FILTER (field = 'created_at') AS created_at,
    max(moment) FILTER (field = 'updated_at') AS updated_at,
    max(moment) FILTER (field = 'resolved_at') AS resolved_at,
    max(text) FILTER (field = 'product_version' AND readable) AS product_version,
    max(whole) FILTER (field = 'satisfaction_score' AND readable)::int AS satisfaction_score,
    bool_or(if(readable, fault IS NOT NULL, required AND type <> 'timestamp')) AS invalid_schema,
    bool_or(NOT readable) AS missing_row
FROM {{raw_faults}}
GROUP BY ALL
