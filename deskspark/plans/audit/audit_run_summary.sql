WITH lines AS (
    SELECT *, if(json_valid(labels_json), labels_json, NULL) AS labels
    FROM (SELECT DISTINCT * FROM audit_events WHERE correlation_id IS NOT NULL)
)
SELECT correlation_id, count(*) AS event_count, count(*) FILTER (log_level = 'WARNING') AS warning_count,
    min(event_time) AS started_at, max(event_time) AS ended_at,
    first(event_type ORDER BY event_time DESC, event_type) AS last_event_type,
    bool_or(event_type = 'Data Metrics Persisted') AS completed,
    min(labels ->> '$.env') FILTER (json_type(labels, '$.env') = 'VARCHAR') AS environment
FROM lines
GROUP BY correlation_id
