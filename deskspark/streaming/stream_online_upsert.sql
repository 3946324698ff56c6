SELECT ticket_id, change_id, updated_at, priority, customer_sentiment, satisfaction_score, versions
FROM {{change_winners}}
