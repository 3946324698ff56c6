WITH daily AS (
    SELECT product, created_day, count(*) AS volume, count(*) FILTER (NOT answered) AS unanswered,
        count(*) FILTER (answered AND NOT auto_suggestion_accepted) AS rejected,
        volume >= 3 AND unanswered > volume / 2 AS alert
    FROM (SELECT *, coalesce(list_count(auto_suggested_solutions), 0) > 0 AS answered FROM {{product_cases}})
    GROUP BY product, created_day
), runs AS (
    SELECT *, created_day - row_number() OVER (PARTITION BY product, alert ORDER BY created_day)::int AS run
    FROM daily
)
SELECT * EXCLUDE (run),
    if(alert, row_number() OVER (PARTITION BY product, alert, run ORDER BY created_day), 0)::int AS alert_streak
FROM runs
