WITH weekly AS (
    SELECT run_id, date_trunc('week', make_timestamp(epoch_us(predicted_at)))::date AS week_start,
        count(*) AS served, count(true_label || predicted_label) AS scored,
        count(*) FILTER (true_label = predicted_label) AS hits,
        avg(confidence) FILTER (confidence BETWEEN 0 AND 1) AS mean_confidence
    FROM predictions
    GROUP BY ALL
)
SELECT run_id, week_start, served, scored, hits / nullif(scored, 0) AS accuracy,
    sum(hits) OVER earlier / nullif(sum(scored) OVER earlier, 0) AS earlier_accuracy, mean_confidence,
    coalesce(scored >= 20 AND round(earlier_accuracy - accuracy, 6) > 0.1, false) AS degraded
FROM weekly
WINDOW earlier AS (PARTITION BY run_id ORDER BY week_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
