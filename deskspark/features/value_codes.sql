-- Codes for the values of the relation "fitted" (field, value, place), with one for "unknown" in every field.
SELECT field, value, (row_number() OVER (PARTITION BY field ORDER BY min(place) NULLS LAST) - 1)::int AS code
FROM (
    SELECT field, value, place FROM fitted WHERE value IS NOT NULL
    UNION ALL
    SELECT field, 'unknown', NULL FROM {{ticket_fields}} WHERE role IN ('categorical', 'target')
)
GROUP BY field, value
