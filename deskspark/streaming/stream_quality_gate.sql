WITH checked AS (SELECT change_id AS row_key, * FROM {{first_deliveries}})
SELECT change_id, invalid_schema, invalid_timing, missing_row, if(flagged, 'quarantine', 'clean') AS route
FROM {{checked_rows}}
