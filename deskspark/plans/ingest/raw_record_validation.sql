SELECT file_id, record_no, field, fault FROM {{raw_faults}} WHERE fault IS NOT NULL
UNION
SELECT file_id, record_no, field, 'extra'
FROM (SELECT file_id, record_no, unnest(json_keys(record)) AS field FROM {{raw_records}})
WHERE field NOT IN (SELECT field FROM {{ticket_fields}})
