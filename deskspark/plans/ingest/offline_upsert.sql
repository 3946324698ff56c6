SELECT ticket_id,
    CASE WHEN NOT was_stored THEN 'inserted' WHEN from_change THEN 'updated' ELSE 'kept' END AS action,
    source_id, updated_at, resolved_at, priority, customer_sentiment, satisfaction_score
FROM {{merged_winners}}
