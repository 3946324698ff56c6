WITH counts AS (
    SELECT count(*) AS rows_evaluated, count(*) FILTER (invalid_schema) AS invalid_schema,
        count(*) FILTER (invalid_timing) AS invalid_timing, count(*) FILTER (missing_row) AS missing_row,
        0::bigint AS invalid_business, count(*) FILTER (flagged) AS rows_removed,
        count(*) FILTER (NOT flagged) AS rows_clean
    FROM {{flagged_snapshot}}
)
SELECT *, printf(
    'invalid_schema=%d, invalid_timing=%d, missing_row=%d, invalid_business=%d',
    invalid_schema, invalid_timing, missing_row, invalid_business
) AS summary
FROM counts
