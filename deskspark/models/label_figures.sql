-- Per run and label, the counts and scores of the predictions that have both labels.
WITH usable AS (FROM predictions WHERE true_label IS NOT NULL AND predicted_label IS NOT NULL),
labels AS (SELECT run_id, true_label AS label FROM usable UNION SELECT run_id, predicted_label FROM usable)
SELECT run_id, label,
    count(*) FILTER (true_label = label) AS support, count(*) FILTER (predicted_label = label) AS predicted,
    count(*) FILTER (true_label = label AND predicted_label = label) AS hits,
    hits / greatest(predicted, 1) AS precision, hits / greatest(support, 1) AS recall,
    if(hits = 0, 0, 2 * precision * recall / (precision + recall)) AS f1
FROM labels JOIN usable USING (run_id)
GROUP BY run_id, label
