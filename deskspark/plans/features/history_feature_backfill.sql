SELECT ticket_id, created_at,
    CASE WHEN customer_id IS NOT NULL THEN rank() OVER (PARTITION BY customer_id ORDER BY created_at) - 1 END
        AS previous_count,
    CASE WHEN product_module IS NOT NULL AND subcategory IS NOT NULL THEN count(*) OVER (
        PARTITION BY product_module, subcategory ORDER BY epoch_us(created_at)
        RANGE BETWEEN 720 * 3600000000 PRECEDING AND 1 PRECEDING
    ) END AS similar_count
FROM {{last_written_rows}}
WHERE created_at IS NOT NULL
