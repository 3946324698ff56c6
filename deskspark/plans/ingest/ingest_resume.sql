SELECT online_rank, row_no, ticket_id, created_at, (SELECT count(*) FROM ticket_rows) AS offline_rows
FROM {{newest_rows}}
