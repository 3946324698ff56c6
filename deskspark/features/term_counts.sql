-- How often each run of one to three words occurs in each snapshot row.
WITH tokenized AS (
    SELECT row_no, regexp_extract_all(lower(concat(
        subject, description, error_logs, stack_trace, resolution, feedback_text,
        array_to_string(agent_actions, ' '), array_to_string(tags, ' ')
    )), '[\p{L}\p{N}_]{2,}') AS words
    FROM ticket_rows
), runs AS (
    SELECT row_no, word AS one, one || ' ' || lead(word) OVER in_text AS two,
        two || ' ' || lead(word, 2) OVER in_text AS three
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM tokenized)
    WINDOW in_text AS (PARTITION BY row_no ORDER BY place)
)
SELECT row_no, term, count(*) AS occurrences
FROM (SELECT row_no, unnest([one, two, three]) AS term FROM runs)
WHERE term IS NOT NULL
GROUP BY ALL
