WITH scores AS (
    SELECT run_id, sum(support)::bigint AS scored, sum(hits) / sum(support) AS accuracy, avg(f1) AS macro_f1
    FROM {{label_figures}}
    GROUP BY run_id
)
SELECT run_id, model_name, target_field, coalesce(scored, 0) AS scored, accuracy, macro_f1,
    CASE WHEN macro_f1 IS NOT NULL THEN row_number() OVER (
        PARTITION BY target_field ORDER BY round(macro_f1, 9) DESC NULLS LAST, started_at DESC, run_id
    )::int END AS target_rank
FROM model_runs LEFT JOIN scores USING (run_id)
