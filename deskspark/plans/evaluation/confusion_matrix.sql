WITH figures AS (FROM {{label_figures}})
SELECT t.run_id, t.label AS true_label, p.label AS predicted_label, count(prediction_id) AS pair_count,
    pair_count / greatest(t.support, 1) AS true_share
FROM figures t
JOIN figures p USING (run_id)
LEFT JOIN predictions served
    ON served.run_id = t.run_id AND served.true_label = t.label AND served.predicted_label = p.label
GROUP BY t.run_id, t.label, p.label, t.support
