WITH coded AS (SELECT row_no AS row_key, * FROM ticket_rows)
SELECT field, value, min(row_key) AS first_row_no,
    (row_number() OVER (PARTITION BY field ORDER BY first_row_no) - 1)::int AS code,
    count(*) OVER (PARTITION BY field)::int AS class_count,
    (row_number() OVER (ORDER BY field, first_row_no) - 1)::int AS one_hot_offset
FROM {{coded_values}}
WHERE value IS NOT NULL
GROUP BY field, value
