-- The snapshot's rows with their quality flags.
WITH checked AS (SELECT row_no AS row_key, * FROM ticket_rows)
SELECT * FROM {{checked_rows}}
