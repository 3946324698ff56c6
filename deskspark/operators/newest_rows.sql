-- The 10,000 most recently created snapshot rows.
SELECT row_number() OVER (ORDER BY created_at DESC, row_no) AS online_rank, *
FROM ticket_rows
WHERE created_at IS NOT NULL
QUALIFY online_rank <= 10000
