WITH placed AS (SELECT seq_id, duration, row_number() OVER (ORDER BY duration NULLS LAST, seq_id) AS position FROM trips),
slices AS (
    SELECT 'listed' AS slice, * FROM placed WHERE position IN (1, 2, 3)
    UNION ALL SELECT 'range', * FROM placed WHERE position BETWEEN 990 AND 1010
    UNION ALL SELECT 'without_first', * FROM placed WHERE position <> 1
)
SELECT *, row_number() OVER (PARTITION BY slice ORDER BY position) AS slice_position FROM slices
