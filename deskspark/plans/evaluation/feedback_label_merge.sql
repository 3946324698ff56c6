WITH winning AS (
    SELECT ticket_id, field, label
    FROM agent_feedback JOIN {{ticket_fields}} ON field = target_field
    WHERE role = 'target' AND list_contains(domain, label)
    QUALIFY row_number() OVER (PARTITION BY ticket_id, field ORDER BY given_at DESC, feedback_id DESC) = 1
), own AS (
    SELECT ticket_id, unnest(['category', 'subcategory', 'customer_sentiment']) AS field,
        unnest([category, subcategory, customer_sentiment]) AS own_label
    FROM {{last_written_rows}}
)
SELECT ticket_id,
    max(coalesce(label, own_label)) FILTER (field = 'category') AS category,
    max(coalesce(label, own_label)) FILTER (field = 'subcategory') AS subcategory,
    max(coalesce(label, own_label)) FILTER (field = 'customer_sentiment') AS customer_sentiment,
    count(label)::int AS reviewed, count(label) FILTER (label IS DISTINCT FROM own_label)::int AS corrected
FROM own LEFT JOIN winning USING (ticket_id, field)
GROUP BY ticket_id
