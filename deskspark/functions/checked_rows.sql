-- The rows of the relation "checked" with their quality flags.
SELECT *, {{is_out_of_order}} AS invalid_timing, invalid_schema OR invalid_timing OR missing_row AS flagged
FROM checked JOIN (
    SELECT row_key, count(fault) > 0 AS invalid_schema, bool_or(missing) AS missing_row,
        bool_or(missing AND required) AS missing_required,
        list(field ORDER BY field) FILTER (fault IS NOT NULL) AS faulty_fields
    FROM {{checked_cells}}
    GROUP BY row_key
) USING (row_key)
