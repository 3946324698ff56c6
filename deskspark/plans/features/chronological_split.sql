WITH cut AS (
    SELECT *, least(greatest(floor(0.7::double * total), 1), total - 2) AS train_end,
        least(greatest(floor(0.85::double * total), train_end + 1), total - 1) AS validation_end
    FROM {{timed_rows}}
)
SELECT row_no, ticket_id, created_at, time_rank,
    CASE WHEN time_rank < train_end THEN 'train' WHEN time_rank < validation_end THEN 'validation'
        ELSE 'test' END AS split
FROM cut
