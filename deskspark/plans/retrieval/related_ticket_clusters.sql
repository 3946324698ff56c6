WITH RECURSIVE edges AS MATERIALIZED (FROM {{mutual_links}}),
labelled(ticket_id, cluster_id) USING KEY (ticket_id) AS (
    SELECT ticket_id, ticket_id FROM {{last_written_rows}}
    UNION ALL
    SELECT target, min(changed.cluster_id)
    FROM labelled changed
    JOIN edges ON source = changed.ticket_id
    JOIN recurring.labelled known ON known.ticket_id = target
    WHERE changed.cluster_id < known.cluster_id
    GROUP BY target
)
SELECT ticket_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM labelled
