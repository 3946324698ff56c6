WITH RECURSIVE curve AS (
    SELECT run_id, epoch, count(*) AS examples,
        avg(ln(shifted_sum) + (largest - logits[label_code + 1])) AS val_loss,
        avg((predicted_code = label_code)::int) AS val_accuracy,
        row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS step
    FROM {{usable_outputs}}
    WHERE label_code >= 0 AND label_code < len(logits)
    GROUP BY run_id, epoch
), walk AS (
    SELECT run_id, step, val_loss AS best_loss, step AS best_step FROM curve WHERE step = 1
    UNION ALL
    SELECT curve.run_id, curve.step, if(val_loss + 0.000001 < best_loss, val_loss, best_loss),
        if(val_loss + 0.000001 < best_loss, curve.step, best_step)
    FROM walk JOIN curve ON curve.run_id = walk.run_id AND curve.step = walk.step + 1
    WHERE walk.step - best_step < 5
)
SELECT run_id, epoch, examples, val_loss, val_accuracy, step <= last_step AS reached, step = kept_step AS kept
FROM curve
JOIN (SELECT run_id, max(step) AS last_step, max(best_step) AS kept_step FROM walk GROUP BY run_id) USING (run_id)
