SELECT online_rank, row_no, ticket_id, created_at FROM {{newest_rows}}
