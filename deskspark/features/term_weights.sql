-- Unit-length TF-IDF weights per snapshot row, with a vocabulary from the training rows.
WITH counts AS (FROM {{term_counts}}),
training AS (SELECT row_no FROM {{timed_rows}} WHERE is_training),
kept AS (
    SELECT term, 1 + ln((1 + (SELECT count(*) FROM training)) / (1 + count(*))) AS idf
    FROM counts JOIN training USING (row_no)
    GROUP BY term HAVING count(*) >= 2
    ORDER BY sum(occurrences) DESC, term LIMIT 200
), weighted AS (
    SELECT *, (1 + ln(occurrences)) * idf AS raw FROM counts JOIN kept USING (term)
)
SELECT row_no, term, dense_rank() OVER (ORDER BY term) - 1 AS term_index,
    raw / sqrt(sum(raw * raw) OVER (PARTITION BY row_no)) AS weight
FROM weighted
