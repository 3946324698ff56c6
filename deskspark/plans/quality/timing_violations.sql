SELECT row_no, ticket_id,
    coalesce(resolved_at < created_at, false) AS resolved_before_created,
    coalesce(updated_at < created_at, false) AS updated_before_created,
    coalesce(resolved_at < updated_at, false) AS resolved_before_updated,
    greatest(
        epoch_us(created_at) - epoch_us(resolved_at),
        epoch_us(created_at) - epoch_us(updated_at),
        epoch_us(updated_at) - epoch_us(resolved_at)
    ) / 1e6 AS worst_seconds
FROM ticket_rows
WHERE {{is_out_of_order}}
