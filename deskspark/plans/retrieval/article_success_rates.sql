WITH mentions AS (
    SELECT *, unnest(list_distinct(list_concat(auto_suggested_solutions, kb_articles_viewed, kb_articles_helpful)))
        AS article_id
    FROM {{last_written_rows}}
), uses AS (
    SELECT article_id, satisfaction_score, list_contains(auto_suggested_solutions, article_id) AS offered,
        list_contains(kb_articles_viewed, article_id) AS opened,
        coalesce(list_contains(kb_articles_helpful, article_id), false) AS helped
    FROM mentions
)
SELECT article_id, count(*) FILTER (offered) AS suggested, count(*) FILTER (opened) AS viewed,
    count(*) FILTER (helped) AS helpful, avg(helped::int) FILTER (opened) AS success_rate,
    avg(satisfaction_score) FILTER (opened AND satisfaction_score BETWEEN 1 AND 5) AS sat_avg
FROM kb_articles LEFT JOIN uses USING (article_id)
GROUP BY article_id
