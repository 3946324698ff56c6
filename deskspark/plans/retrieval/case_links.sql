-- The distinct links from a ticket to another known one.
WITH cases AS (FROM {{last_written_rows}})
SELECT DISTINCT * FROM (SELECT ticket_id AS source, unnest(related_cases) AS target FROM cases)
WHERE source <> target AND target IN (SELECT ticket_id FROM cases)
