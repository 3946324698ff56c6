-- One row per row of the relation "coded", which has a row_key, and categorical feature or target.
SELECT row_key, field, role, domain, document ->> ('$.' || field) AS value
FROM (SELECT row_key, to_json(coded) AS document FROM coded), {{ticket_fields}}
WHERE role IN ('categorical', 'target')
