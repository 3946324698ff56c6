WITH coded AS (SELECT row_no AS row_key, * FROM {{timed_rows}}),
cells AS (FROM {{coded_values}}),
fitted AS (SELECT field, value, time_rank AS place FROM cells JOIN coded USING (row_key) WHERE is_training),
positions AS (FROM {{indicator_positions}}),
texts AS (FROM {{term_weights}}),
text_width AS (SELECT count(DISTINCT term) FROM texts),
plain AS (
    SELECT row_no, [
        escalated, resolution_helpful, known_issue, bug_report_filed,
        contains_error_code, contains_stack_trace, weekend_ticket, after_hours
    ]::double[] || [
        previous_cases, resolution_time_hours, resolution_attempts, agent_experience_months,
        transferred_count, account_age_days, account_monthly_value, similar_issues_last_30_days,
        product_version_age_days, response_count, affected_users
    ] AS numbers
    FROM ticket_rows
), entries AS (
    SELECT row_no, term_index AS place, weight FROM texts
    UNION ALL
    SELECT row_no, (FROM text_width) + generate_subscripts(numbers, 1) - 1, unnest(numbers) FROM plain
    UNION ALL
    SELECT row_key, (FROM text_width) + 19 + coalesce(own.hot, other.hot), 1
    FROM cells
    LEFT JOIN positions own ON own.field = cells.field AND own.value = cells.value
    JOIN positions other ON other.field = cells.field AND other.value = 'unknown'
)
SELECT row_no, ((FROM text_width) + 19 + (SELECT count(*) FROM positions))::int AS width,
    list(place::int ORDER BY place) AS indices, list(weight ORDER BY place) AS weights
FROM entries
WHERE weight <> 0 AND NOT isnan(weight)
GROUP BY row_no
