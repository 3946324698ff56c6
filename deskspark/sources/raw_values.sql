-- One row per raw record and ticket field, with the value read as each type that it can be read as.
WITH cells AS (
    SELECT r.* EXCLUDE (record), f.*, json_type(record, '$.' || field) AS kind,
        record -> ('$.' || field) AS node, record ->> ('$.' || field) AS text
    FROM {{raw_records}} r, {{ticket_fields}} f
), numbers AS (
    SELECT *,
        CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?')
            THEN try_cast(text AS double) END AS number,
        CASE WHEN number = floor(number) THEN try_cast(text AS bigint) END AS whole
    FROM cells
), times AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(
                text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?'
            ) THEN try_cast(text || if(regexp_matches(text, '(Z|[+-]\d\d:\d\d)$'), '', 'Z') AS timestamptz)
            WHEN kind <> 'VARCHAR' AND whole BETWEEN -62135596800 AND 253402300799 THEN to_timestamp(whole)
        END AS moment
    FROM numbers
)
SELECT *, coalesce(CASE type
    WHEN 'string' THEN kind = 'VARCHAR'
    WHEN 'double' THEN number IS NOT NULL
    WHEN 'bigint' THEN whole IS NOT NULL
    WHEN 'int' THEN try_cast(whole AS int) IS NOT NULL
    WHEN 'boolean' THEN lower(text) IN ('true', 'false', 'yes', 'no', '0', '1')
    WHEN 'timestamp' THEN moment IS NOT NULL
    ELSE kind = 'ARRAY' AND list_has_all(['VARCHAR', 'NULL'], json_type(node, '$[*]'))
END, false) AS readable
FROM times
