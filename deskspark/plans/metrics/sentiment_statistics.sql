-- Statistics of the relation "measured", overall and per valid sentiment.
WITH segmented AS (
    SELECT 'all' AS segment, * FROM measured
    UNION ALL
    SELECT customer_sentiment, * FROM measured WHERE customer_sentiment IN {{valid_customer_sentiment}}
)
SELECT * FROM {{segment_statistics}}
UNION ALL
SELECT 'all', 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0 WHERE NOT EXISTS (FROM measured)
