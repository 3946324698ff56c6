WITH figures AS (FROM {{label_figures}}),
lines AS (
    SELECT run_id, 1 AS section, 'label' AS row_kind, label, precision, recall, f1, support FROM figures
    UNION ALL
    SELECT run_id, 2, 'macro avg', NULL, avg(precision), avg(recall), avg(f1), sum(support)
    FROM figures GROUP BY run_id
    UNION ALL
    SELECT run_id, 3, 'weighted avg', NULL, sum(precision * support) / sum(support),
        sum(recall * support) / sum(support), sum(f1 * support) / sum(support), sum(support)
    FROM figures GROUP BY run_id
)
SELECT run_id,
    row_number() OVER (
        PARTITION BY run_id ORDER BY section, list_position(class_names, label) NULLS LAST, label
    )::int AS row_order,
    row_kind, label, precision, recall, f1, support::bigint AS support, accuracy
FROM lines
JOIN (SELECT run_id, sum(hits) / sum(support) AS accuracy FROM figures GROUP BY run_id) USING (run_id)
LEFT JOIN model_runs USING (run_id)
