WITH fitted AS (SELECT field, value, first_row_no AS place FROM {{category_index}}),
positions AS (FROM {{indicator_positions}}),
cells AS (WITH coded AS (SELECT change_id AS row_key, * FROM {{first_deliveries}}) FROM {{coded_values}})
SELECT row_key AS change_id, (SELECT count(*) FROM positions)::int AS width,
    list(coalesce(own.hot, other.hot) ORDER BY cells.field) AS hot_indices
FROM cells
LEFT JOIN positions own ON own.field = cells.field AND own.value = cells.value
JOIN positions other ON other.field = cells.field AND other.value = 'unknown'
GROUP BY row_key
