SELECT dataset, segment, volume, res_avg, res_p50, res_p90, sat_avg
FROM (
    SELECT 'offline' AS dataset, * FROM {{offline_metrics_run}}
    UNION ALL
    SELECT 'cleaned', *
    FROM (WITH measured AS (FROM {{flagged_snapshot}} WHERE NOT flagged) SELECT * FROM {{sentiment_statistics}})
)
