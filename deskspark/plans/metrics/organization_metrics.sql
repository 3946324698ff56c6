WITH timed AS (SELECT *, epoch_us(resolved_at) - epoch_us(created_at) AS micros FROM ticket_rows),
segmented AS (SELECT organization_id AS segment, * FROM timed WHERE organization_id IS NOT NULL),
counts AS (
    SELECT segment, count(DISTINCT customer_id) AS customers,
        count(*) FILTER (micros > (SELECT round_even(quantile_cont(micros, 0.9), 0) FROM timed)) AS slow_count
    FROM segmented
    GROUP BY segment
)
SELECT segment AS organization_id, volume, customers, res_avg, res_p50, res_p75, res_p90, sat_avg, slow_count
FROM {{segment_statistics}} JOIN counts USING (segment)
