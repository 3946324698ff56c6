SELECT file_id, record_no, landed_at, ticket_id, created_at, product_version, satisfaction_score
FROM {{raw_cases}}
