-- Per ticket id, the snapshot row that was written last.
SELECT * FROM ticket_rows
WHERE ticket_id IS NOT NULL
QUALIFY row_no = max(row_no) OVER (PARTITION BY ticket_id)
