WITH lists AS (
    SELECT product, strftime({{creation_day}}, '%Y-%m') AS created_month,
        list_distinct(kb_articles_helpful) AS relevant,
        list_filter(
            coalesce(auto_suggested_solutions, []),
            lambda id, place: id IS NOT NULL AND list_position(auto_suggested_solutions, id) = place
        ) AS ranking
    FROM {{last_written_rows}}
    WHERE product IN {{valid_product}} AND created_at IS NOT NULL
), marked AS (
    SELECT *, list_transform(ranking, lambda id: list_contains(relevant, id)::int) AS hits
    FROM lists WHERE len(relevant) > 0
)
SELECT product, created_month, count(*) AS judged, avg(list_contains(hits, 1)::int) AS hit_rate,
    avg(coalesce(1 / list_position(hits, 1), 0)) AS mrr,
    avg(coalesce(list_sum(hits), 0) / len(relevant)) AS mean_recall
FROM marked
GROUP BY product, created_month
