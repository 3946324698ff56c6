WITH dated AS (
    SELECT {{creation_day}} AS day, * FROM ticket_rows WHERE customer_sentiment IN {{valid_customer_sentiment}}
), segmented AS (
    SELECT {'sentiment': ends.customer_sentiment, 'day': ends.day} AS segment, dated.*
    FROM (SELECT DISTINCT customer_sentiment, day FROM dated) ends
    JOIN dated ON dated.customer_sentiment = ends.customer_sentiment AND ends.day - dated.day BETWEEN 0 AND 6
)
SELECT segment.sentiment AS customer_sentiment, segment.day AS created_day, volume, res_p50, res_p90, sat_avg
FROM {{segment_statistics}}
