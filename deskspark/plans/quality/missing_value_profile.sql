WITH checked AS (SELECT row_no AS row_key, * FROM ticket_rows),
gaps AS (SELECT field, count(*) OVER (PARTITION BY row_key) AS in_row FROM {{checked_cells}} WHERE missing)
SELECT field, required AS is_required, count(in_row) AS missing_count,
    count(in_row) / greatest((SELECT count(*) FROM ticket_rows), 1) AS missing_share,
    count(*) FILTER (in_row = 1) AS sole_count
FROM {{ticket_fields}} LEFT JOIN gaps USING (field)
GROUP BY field, required
