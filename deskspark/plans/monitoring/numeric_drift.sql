WITH documents AS (
    SELECT true AS is_baseline, to_json(t) AS document FROM ticket_rows t
    UNION ALL
    SELECT false, to_json(c) FROM {{first_deliveries}} c
), fields AS (SELECT field FROM {{ticket_fields}} WHERE role = 'numeric'),
shares AS (
    SELECT field, is_baseline,
        count(*) FILTER (is_baseline) OVER up_to / nullif(count(*) FILTER (is_baseline) OVER whole, 0)
        - count(*) FILTER (NOT is_baseline) OVER up_to / nullif(count(*) FILTER (NOT is_baseline) OVER whole, 0)
            AS gap
    FROM (SELECT field, is_baseline, (document ->> ('$.' || field))::double AS value FROM documents, fields)
    WHERE isfinite(value)
    WINDOW whole AS (PARTITION BY field), up_to AS (PARTITION BY field ORDER BY value)
)
SELECT field, count(*) FILTER (is_baseline) AS baseline_count,
    count(*) FILTER (NOT is_baseline) AS incoming_count, max(abs(gap)) AS distance
FROM fields LEFT JOIN shares USING (field)
GROUP BY field
