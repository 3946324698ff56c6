SELECT row_no, ticket_id, category, subcategory, expected_category
FROM ticket_rows JOIN {{subcategories}} USING (subcategory)
WHERE category <> expected_category AND category IN {{valid_category}}
