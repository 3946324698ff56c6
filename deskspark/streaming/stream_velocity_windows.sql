SELECT product, to_timestamp((floor(epoch_us(created_at) / 900e6) - back) * 900) AS window_start,
    count(*) AS volume, count(*) FILTER (priority = 'critical') AS critical,
    count(*) FILTER (customer_sentiment IN ('angry', 'frustrated')) AS negative
FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM ticket_rows)
WHERE product IN {{valid_product}} AND created_at IS NOT NULL
GROUP BY ALL
