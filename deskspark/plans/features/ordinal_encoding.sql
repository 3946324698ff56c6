WITH coded AS (SELECT row_no AS row_key, * FROM {{timed_rows}}),
cells AS (FROM {{coded_values}}),
fitted AS (SELECT field, value, time_rank AS place FROM cells JOIN coded USING (row_key) WHERE is_training),
codes AS (FROM {{value_codes}}),
encoded AS (
    SELECT row_key, cells.field, role, coalesce(own.code, other.code) AS code
    FROM cells
    LEFT JOIN codes own ON own.field = cells.field AND own.value = cells.value
    JOIN codes other ON other.field = cells.field AND other.value = 'unknown'
)
SELECT row_key AS row_no, list(code ORDER BY field) FILTER (role = 'categorical') AS feature_codes,
    max(code) FILTER (field = 'category') AS category_code,
    max(code) FILTER (field = 'subcategory') AS subcategory_code,
    max(code) FILTER (field = 'customer_sentiment') AS sentiment_code
FROM encoded
GROUP BY row_key
