-- Per ticket id, the snapshot row that was updated last.
SELECT * FROM ticket_rows
WHERE ticket_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC NULLS LAST, row_no DESC) = 1
