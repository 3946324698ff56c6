WITH scored AS (
    SELECT max(moment) FILTER (field = 'created_at') AS created_at,
        max(number) FILTER (field = 'satisfaction_score') AS score
    FROM {{raw_values}}
    GROUP BY file_id, record_no
)
SELECT coalesce(strftime({{creation_day}}, '%Y-%m'), 'none') AS created_month,
    count(*) AS volume, count(score) AS score_count, coalesce(avg(score), 0) AS sat_avg,
    coalesce(quantile_cont(score, 0.5), 0) AS sat_p50,
    coalesce(quantile_cont(score, 0.75), 0) AS sat_p75,
    coalesce(quantile_cont(score, 0.9), 0) AS sat_p90
FROM scored
GROUP BY 1
