WITH RECURSIVE edges AS MATERIALIZED (FROM {{mutual_links}}),
cases AS (
    SELECT *, coalesce(resolution_helpful AND resolved_at IS NOT NULL, false) AS solved FROM {{last_written_rows}}
), reached(node, hops, goal) USING KEY (node) AS (
    SELECT ticket_id, 0, ticket_id FROM cases WHERE solved
    UNION ALL
    SELECT target, min(hops) + 1, min(goal)
    FROM reached JOIN edges ON source = node
    WHERE target NOT IN (SELECT node FROM recurring.reached)
    GROUP BY target
)
SELECT own.ticket_id, hops, goal AS solved_ticket_id, found.resolution_code
FROM cases own LEFT JOIN reached ON node = own.ticket_id LEFT JOIN cases found ON found.ticket_id = goal
WHERE NOT own.solved
