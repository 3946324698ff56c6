-- The current cases that have a valid product and a day of creation.
SELECT *, {{creation_day}} AS created_day
FROM {{last_written_rows}}
WHERE product IN {{valid_product}} AND created_at IS NOT NULL
