-- Per ticket id, the version that wins among the snapshot's rows and the changes.
SELECT *, bool_or(NOT from_change) OVER (PARTITION BY ticket_id) AS was_stored
FROM (
    SELECT false AS from_change, row_no AS source_id, * EXCLUDE (row_no) FROM ticket_rows
    UNION ALL BY NAME
    SELECT true AS from_change, change_id AS source_id, * EXCLUDE (change_id, received_at) FROM ticket_changes
)
WHERE ticket_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ticket_id ORDER BY updated_at DESC NULLS LAST, from_change DESC, source_id DESC
) = 1
