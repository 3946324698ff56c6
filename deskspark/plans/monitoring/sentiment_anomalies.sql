WITH daily AS (
    SELECT product, created_day, count(*) AS volume,
        count(*) FILTER (customer_sentiment IN ('angry', 'frustrated')) AS negative
    FROM {{product_cases}}
    WHERE customer_sentiment IN {{valid_customer_sentiment}}
    GROUP BY ALL
), shares AS (
    SELECT *, (
        SELECT sum(negative) / sum(volume) FROM daily earlier
        WHERE earlier.product = daily.product AND daily.created_day - earlier.created_day BETWEEN 1 AND 28
    ) AS p
    FROM daily
)
SELECT product, created_day, volume, negative, p AS baseline_share,
    CASE WHEN p > 0 AND p < 1 THEN round((negative - volume * p) / sqrt(volume * p * (1 - p)), 6) END AS z_score,
    coalesce(volume >= 5 AND z_score >= 3, false) AS is_anomaly
FROM shares
