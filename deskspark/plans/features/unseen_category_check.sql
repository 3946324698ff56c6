WITH coded AS (SELECT row_no AS row_key, * FROM {{timed_rows}})
SELECT field, if(cells.value IS NULL, 'null', 'unseen') AS problem, coalesce(cells.value, '') AS value,
    count(*) AS row_count, min(row_no) AS first_row_no
FROM {{coded_values}} cells JOIN coded USING (row_key)
GROUP BY field, cells.value
HAVING cells.value IS NULL OR NOT bool_or(is_training)
