-- Per ticket id, the change that was updated last.
SELECT *, count(*) OVER (PARTITION BY ticket_id) AS versions
FROM {{first_deliveries}}
WHERE ticket_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC NULLS LAST, change_id DESC) = 1
