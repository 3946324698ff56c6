-- The snapshot's rows with their place in time, and whether they are among the first 70%.
SELECT *, row_number() OVER (ORDER BY created_at NULLS LAST, row_no) - 1 AS time_rank, count(*) OVER () AS total,
    time_rank < floor(0.7::double * total) AS is_training
FROM ticket_rows
