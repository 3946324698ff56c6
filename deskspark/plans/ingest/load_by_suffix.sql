WITH formats AS (
    SELECT file_id, body,
        coalesce(nullif(regexp_extract(file_path, '(json|parquet|csv)$'), ''), 'unknown') AS file_format,
        regexp_replace(body, '"[^"]*"', '_', 'g') AS unquoted
    FROM export_files
), counted AS (
    SELECT file_id, file_format, CASE
        WHEN file_format = 'json' THEN len(records)
        WHEN file_format = 'csv' AND body <> '' AND NOT contains(unquoted, '"')
        THEN greatest(len(list_filter(regexp_split_to_array(unquoted, '\r?\n'), lambda l: l <> '')) - 1, 0)
    END AS record_count
    FROM formats LEFT JOIN {{readable_json_files}} USING (file_id)
)
SELECT file_id, file_format,
    CASE WHEN file_format = 'unknown' THEN 'rejected' WHEN record_count IS NULL THEN 'unreadable'
        ELSE 'loaded' END AS status,
    record_count
FROM counted
