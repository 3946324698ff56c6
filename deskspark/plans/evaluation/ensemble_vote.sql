WITH votes AS (
    SELECT ticket_id, target_field, predicted_label, if(confidence BETWEEN 0 AND 1, confidence, 0) AS weight
    FROM predictions JOIN model_runs USING (run_id)
    WHERE ticket_id IS NOT NULL AND predicted_label IS NOT NULL AND target_field IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, ticket_id ORDER BY predicted_at DESC, prediction_id DESC) = 1
)
SELECT ticket_id, target_field, predicted_label AS label, (sum(count(*)) OVER poll)::bigint AS voters,
    count(*) AS label_votes, sum(weight) / nullif(sum(sum(weight)) OVER poll, 0) AS weight_share
FROM votes
GROUP BY ticket_id, target_field, predicted_label
WINDOW poll AS (PARTITION BY ticket_id, target_field)
QUALIFY row_number() OVER (poll ORDER BY round(sum(weight), 6) DESC, count(*) DESC, predicted_label) = 1
