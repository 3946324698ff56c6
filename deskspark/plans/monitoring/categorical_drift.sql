WITH coded AS (
    SELECT row_no AS row_key, strftime({{creation_day}}, '%Y-%m') AS created_month, *
    FROM ticket_rows WHERE created_at IS NOT NULL
), counts AS (
    SELECT created_month, field, coalesce(list_position(domain, value), 0) AS bucket, count(*) AS held
    FROM {{coded_values}} JOIN coded USING (row_key)
    GROUP BY ALL
), shares AS (
    SELECT created_month, field, bucket, volume, coalesce(held, 0) / volume AS share,
        greatest(share, 0.0001) AS a, first(a) OVER (PARTITION BY field, bucket ORDER BY created_month) AS b
    FROM (SELECT created_month, count(*) AS volume FROM coded GROUP BY ALL)
    CROSS JOIN (SELECT DISTINCT field, bucket FROM counts)
    LEFT JOIN counts USING (created_month, field, bucket)
)
SELECT created_month, field, volume, sum(if(bucket = 0, share, 0)) AS other_share, sum((a - b) * ln(a / b)) AS psi
FROM shares
WHERE created_month > (SELECT min(created_month) FROM coded)
GROUP BY ALL
