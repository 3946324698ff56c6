SELECT category, count(*) AS row_count, count(DISTINCT subcategory) AS class_count,
    min(created_at) AS first_created, max(created_at) AS last_created
FROM ticket_rows
WHERE category IN {{valid_category}}
GROUP BY category
