WITH segmented AS (
    SELECT [by_product, by_tier, by_sentiment] AS segment, *
    FROM ticket_rows,
        unnest(if(product IN {{valid_product}}, ['*', product], ['*'])) p(by_product),
        unnest(if(customer_tier IN {{valid_customer_tier}}, ['*', customer_tier], ['*'])) t(by_tier),
        unnest(if(customer_sentiment IN {{valid_customer_sentiment}}, ['*', customer_sentiment], ['*']))
            s(by_sentiment)
)
SELECT segment[1] AS product, segment[2] AS customer_tier, segment[3] AS customer_sentiment,
    volume, res_avg, res_p50, res_p75, res_p90, sat_avg, sat_p50
FROM {{segment_statistics}}
