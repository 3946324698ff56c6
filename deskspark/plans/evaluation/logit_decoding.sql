SELECT output_id, predicted_code::int AS predicted_code, class_names[predicted_code + 1] AS predicted_label,
    1 / shifted_sum AS probability
FROM epoch_logits
LEFT JOIN model_runs USING (run_id)
LEFT JOIN {{usable_outputs}} USING (output_id)
