WITH statistics AS (
    SELECT segment, volume, unnest(['avg', 'p50', 'P75', 'p90']) AS statistic,
        unnest([res_avg, res_p50, res_p75, res_p90]) AS res_time,
        unnest([sat_avg, sat_p50, sat_p75, sat_p90]) AS sat_score
    FROM {{offline_metrics_run}}
), measures AS (
    SELECT *, unnest(['res_time', 'sat_score']) AS measure, unnest([res_time, sat_score]) AS number
    FROM statistics
), entries AS (
    SELECT measure || '_all.' || statistic AS metric_key, number FROM measures WHERE segment = 'all'
    UNION
    SELECT concat_ws('.', measure || '_by_senti', segment, measure, statistic), number
    FROM measures WHERE segment <> 'all'
    UNION
    SELECT concat_ws('.', measure || '_by_senti', segment, 'volume'), volume FROM measures WHERE segment <> 'all'
)
SELECT metric_key, rtrim(rtrim(round(number::decimal(30, 9), 6)::varchar, '0'), '.') AS metric_value
FROM entries
