-- The links between cases, in both directions.
WITH links AS (FROM {{case_links}})
SELECT source, target FROM links UNION SELECT target, source FROM links
