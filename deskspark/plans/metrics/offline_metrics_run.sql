WITH measured AS (FROM ticket_rows)
SELECT * FROM {{sentiment_statistics}}
