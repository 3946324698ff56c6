SELECT DISTINCT prediction_id, feedback_id, run_id,
    (epoch_us(given_at) - epoch_us(predicted_at)) / 1e6 AS delay_seconds,
    coalesce(label = predicted_label, false) AS agrees
FROM predictions JOIN model_runs USING (run_id) JOIN agent_feedback USING (ticket_id, target_field)
WHERE label IS NOT NULL AND delay_seconds BETWEEN 0 AND 168 * 3600
