SELECT coalesce({{creation_day}}::varchar, 'none') AS created_day, count(*) AS rows_evaluated,
    count(*) FILTER (invalid_schema) AS invalid_schema, count(*) FILTER (invalid_timing) AS invalid_timing,
    count(*) FILTER (missing_row) AS missing_row, avg((NOT flagged)::int) AS clean_share
FROM {{flagged_snapshot}}
GROUP BY 1
