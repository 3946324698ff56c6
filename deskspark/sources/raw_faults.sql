-- One row per raw record and ticket field, with its fault if it has one.
SELECT *, CASE
    WHEN kind IS NULL THEN if(required, 'absent', NULL)
    WHEN kind = 'NULL' THEN if(required AND type <> 'timestamp', 'null', NULL)
    WHEN NOT readable THEN 'unreadable'
    WHEN NOT list_contains(domain, if(type = 'int', whole::varchar, text)) THEN 'domain'
    WHEN number < minimum OR number > maximum THEN 'bound'
    WHEN kind = 'ARRAY' AND list_contains(json_type(node, '$[*]'), 'NULL') THEN 'null_element'
END AS fault
FROM {{raw_values}}
