WITH rides AS (
    SELECT *, subsc_type = 'Casual' AS casual FROM trips WHERE subsc_type IN ('Casual', 'Registered') AND duration IS NOT NULL
),
scoped AS (
    SELECT 'all' AS scope, NULL::BIGINT AS station_id, casual, duration FROM rides
    UNION ALL SELECT 'station', strt_statn, casual, duration FROM rides WHERE strt_statn IS NOT NULL
),
ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM scoped WINDOW by_score AS (PARTITION BY scope, station_id ORDER BY duration)
)
SELECT scope, station_id, count(*) FILTER (casual) AS positives, count(*) FILTER (NOT casual) AS negatives,
    (sum(mid_rank) FILTER (casual) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_area,
    avg((duration > 900)::INT) FILTER (casual) AS sensitivity,
    avg((duration <= 900)::INT) FILTER (NOT casual) AS specificity
FROM ranked
GROUP BY scope, station_id
