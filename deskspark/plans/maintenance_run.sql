WITH checked AS (
    SELECT *, {{is_out_of_order}} AS invalid_timing FROM {{raw_cases}}
)
SELECT count(*) AS offline_rows, least(count(created_at), 10000) AS online_rows,
    count(*) FILTER (invalid_schema) AS invalid_schema,
    count(*) FILTER (invalid_timing) AS invalid_timing,
    count(*) FILTER (missing_row) AS missing_row,
    count(*) FILTER (NOT (invalid_schema OR invalid_timing OR missing_row)) AS rows_clean,
    coalesce(quantile_cont({{resolution_seconds}}, 0.5), 0) AS res_p50,
    coalesce(avg(satisfaction_score), 0) AS sat_avg
FROM checked
