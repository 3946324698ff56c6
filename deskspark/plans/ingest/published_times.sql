-- The online store without its documents, whose key order and spacing are open.
SELECT ticket_id, row_no,
    strftime(make_timestamp(epoch_us(created_at)), '%Y-%m-%dT%H:%M:%S+0000') AS created_text,
    strftime(make_timestamp(epoch_us(updated_at)), '%Y-%m-%dT%H:%M:%S+0000') AS updated_text,
    strftime(make_timestamp(epoch_us(resolved_at)), '%Y-%m-%dT%H:%M:%S+0000') AS resolved_text
FROM {{newest_rows}}
WHERE ticket_id IS NOT NULL
QUALIFY online_rank = max(online_rank) OVER (PARTITION BY ticket_id)
