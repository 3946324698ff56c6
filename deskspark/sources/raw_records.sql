-- One row per object of the readable JSON exports.
SELECT file_id, landed_at, generate_subscripts(records, 1) - 1 AS record_no, unnest(records) AS record
FROM {{readable_json_files}}
