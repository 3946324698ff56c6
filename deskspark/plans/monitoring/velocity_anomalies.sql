WITH daily AS (SELECT product, created_day, count(*) AS volume FROM {{product_cases}} GROUP BY ALL),
baselines AS (
    SELECT days.product, days.created_day,
        avg(coalesce(earlier.volume, 0)) AS baseline_mean, stddev_pop(coalesce(earlier.volume, 0)) AS deviation
    FROM (SELECT *, unnest(range(1, 29))::int AS back FROM daily) days
    LEFT JOIN daily earlier ON earlier.product = days.product AND earlier.created_day = days.created_day - back
    WHERE days.created_day >= (SELECT min(created_day) + 28 FROM daily)
    GROUP BY ALL
)
SELECT product, created_day, volume, baseline_mean,
    round((volume - baseline_mean) / greatest(deviation, 1), 6) AS z_score,
    coalesce(z_score >= 3, false) AS is_anomaly
FROM daily LEFT JOIN baselines USING (product, created_day)
