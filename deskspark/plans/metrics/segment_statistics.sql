-- Statistics per value of the column "segment" of the relation "segmented".
SELECT segment, count(*) AS volume,
    count(res) AS res_count, coalesce(avg(res), 0) / 1e6 AS res_avg,
    coalesce(quantile_cont(res, 0.5), 0) / 1e6 AS res_p50,
    coalesce(quantile_cont(res, 0.75), 0) / 1e6 AS res_p75,
    coalesce(quantile_cont(res, 0.9), 0) / 1e6 AS res_p90,
    count(sat) AS sat_count, coalesce(avg(sat), 0) AS sat_avg,
    coalesce(quantile_cont(sat, 0.5), 0) AS sat_p50,
    coalesce(quantile_cont(sat, 0.75), 0) AS sat_p75,
    coalesce(quantile_cont(sat, 0.9), 0) AS sat_p90
FROM (
    SELECT segment, epoch_us(resolved_at) - epoch_us(created_at) AS res, satisfaction_score AS sat FROM segmented
)
GROUP BY segment
