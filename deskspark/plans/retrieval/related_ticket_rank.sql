WITH RECURSIVE links AS MATERIALIZED (FROM {{case_links}}),
nodes AS MATERIALIZED (
    SELECT ticket_id, count(*) OVER () AS total,
        (SELECT count(*) FROM links WHERE target = ticket_id) AS in_links,
        (SELECT count(*) FROM links WHERE source = ticket_id) AS out_links
    FROM {{last_written_rows}}
), scores AS (
    SELECT 0 AS step, *, 1 / total AS score FROM nodes
    UNION ALL
    SELECT step + 1, ticket_id, total, in_links, out_links,
        0.15 / total + 0.85 * (coalesce(incoming, 0) + sum(if(out_links = 0, score, 0)) OVER () / total)
    FROM scores LEFT JOIN (
        SELECT target, sum(score / out_links) AS incoming
        FROM scores JOIN links ON source = ticket_id GROUP BY target
    ) ON target = ticket_id
    WHERE step < 20
)
SELECT ticket_id, in_links, out_links, score FROM scores WHERE step = 20
