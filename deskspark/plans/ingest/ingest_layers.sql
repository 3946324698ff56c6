SELECT row_number() OVER (ORDER BY created_at DESC NULLS LAST, file_id, record_no) AS online_rank,
    file_id, record_no, ticket_id, created_at, count(*) OVER () AS bronze_rows, count(*) OVER () AS offline_rows
FROM {{raw_cases}}
QUALIFY online_rank <= 10000 AND created_at IS NOT NULL
