SELECT row_no, category, row_number() OVER (PARTITION BY category ORDER BY time_rank) - 1 AS class_rank,
    (3 * class_rank // count(*) OVER (PARTITION BY category))::int AS fold
FROM {{timed_rows}}
WHERE is_training AND category IN {{valid_category}}
