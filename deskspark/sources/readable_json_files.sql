-- The JSON exports whose body is one complete array of objects, with those objects.
SELECT * FROM (
    SELECT file_id, landed_at,
        CASE WHEN json_valid(body) THEN
            CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END
        END AS records
    FROM export_files
    WHERE suffix(file_path, 'json')
)
WHERE len(records) = len(list_filter(records, lambda record: json_type(record) = 'OBJECT'))
