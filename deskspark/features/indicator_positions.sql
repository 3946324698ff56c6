-- The one-hot position of each code of the categorical features.
SELECT field, value, (row_number() OVER (ORDER BY field, code) - 1)::int AS hot
FROM {{value_codes}} JOIN {{ticket_fields}} USING (field)
WHERE role = 'categorical'
