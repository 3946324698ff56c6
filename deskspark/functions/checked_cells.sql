-- One row per row of the relation "checked", which has a row_key, and ticket field, with the field's fault.
WITH cells AS (
    SELECT row_key, f.*, document -> ('$.' || field) AS node, document ->> ('$.' || field) AS text
    FROM (SELECT row_key, to_json(checked) AS document FROM checked), {{ticket_fields}} f
)
SELECT row_key, field, required, text IS NULL OR (type = 'double' AND text = 'NaN') AS missing, CASE
    WHEN text IS NULL THEN if(required AND type <> 'timestamp', 'null', NULL)
    WHEN NOT list_contains(domain, text) THEN 'domain'
    WHEN type = 'double' AND text = 'NaN' THEN 'bound'
    WHEN try_cast(text AS double) < minimum OR try_cast(text AS double) > maximum THEN 'bound'
    WHEN list_contains(json_type(node, '$[*]'), 'NULL') THEN 'null_element'
END AS fault
FROM cells
