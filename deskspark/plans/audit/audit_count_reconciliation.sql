WITH payloads AS (
    SELECT correlation_id, event_time, if(json_valid(payload_json), payload_json, NULL) AS payload,
        regexp_extract(payload ->> '$.entity_key', '^(raw|bronze|offline|online)/', 1) AS layer,
        if(layer = 'raw', '$.records_loaded', '$.records_written') AS path
    FROM audit_events
    WHERE correlation_id IS NOT NULL
), reports AS (
    SELECT correlation_id, layer, try_cast(payload ->> path AS bigint) AS reported
    FROM payloads
    WHERE layer <> '' AND json_type(payload, path) IN ('BIGINT', 'UBIGINT')
    QUALIFY row_number() OVER (PARTITION BY correlation_id, layer ORDER BY event_time DESC, reported DESC) = 1
)
SELECT correlation_id,
    max(reported) FILTER (layer = 'raw') AS raw_rows, max(reported) FILTER (layer = 'bronze') AS bronze_rows,
    max(reported) FILTER (layer = 'offline') AS offline_rows,
    max(reported) FILTER (layer = 'online') AS online_rows,
    CASE WHEN count(*) < 4 THEN 'incomplete'
        WHEN raw_rows = bronze_rows AND raw_rows = offline_rows AND online_rows <= least(offline_rows, 10000)
        THEN 'balanced' ELSE 'mismatch' END AS status
FROM reports
GROUP BY correlation_id
