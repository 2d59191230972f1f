WITH sorted AS (
    SELECT list(duration::DOUBLE ORDER BY duration) AS v, count(*) AS n, ((count(*) + 3) // 2) / 2 AS depth
    FROM trips WHERE duration IS NOT NULL
),
fences AS (
    SELECT n, (v[floor(depth)::BIGINT] + v[ceil(depth)::BIGINT]) / 2 AS lower_hinge,
        (v[-floor(depth)::BIGINT] + v[-ceil(depth)::BIGINT]) / 2 AS upper_hinge,
        lower_hinge - 1.5 * (upper_hinge - lower_hinge) AS low, upper_hinge + 1.5 * (upper_hinge - lower_hinge) AS high
    FROM sorted
)
SELECT seq_id, duration, strt_statn, end_statn
FROM trips
WHERE duration IS NULL OR duration BETWEEN (SELECT low FROM fences) AND (SELECT high FROM fences)
