WITH checked AS (SELECT row_no AS row_key, * FROM ticket_rows)
SELECT row_no, field, ticket_id, fault
FROM {{checked_cells}} JOIN checked USING (row_key)
WHERE fault IS NOT NULL
