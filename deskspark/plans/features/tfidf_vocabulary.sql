SELECT term, (row_number() OVER (ORDER BY term) - 1)::int AS term_index, total_count, doc_count,
    1 + ln((1 + (SELECT count(*) FROM ticket_rows)) / (1 + doc_count)) AS idf
FROM (
    SELECT term, sum(occurrences)::bigint AS total_count, count(*) AS doc_count
    FROM {{term_counts}}
    GROUP BY term HAVING doc_count >= 2
    ORDER BY total_count DESC, term LIMIT 200
)
