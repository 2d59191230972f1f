WITH scoped AS (
    SELECT 'all' AS scope, NULL::VARCHAR AS subsc_type, duration FROM trips
    UNION ALL SELECT 'type', subsc_type, duration FROM trips
),
sorted AS (
    SELECT scope, subsc_type, list(duration::DOUBLE ORDER BY duration) AS v, count(*) AS n, ((count(*) + 3) // 2) / 2 AS depth
    FROM scoped WHERE duration IS NOT NULL GROUP BY scope, subsc_type
),
fences AS (
    SELECT scope, subsc_type, n, (v[floor(depth)::BIGINT] + v[ceil(depth)::BIGINT]) / 2 AS lower_hinge,
        (v[-floor(depth)::BIGINT] + v[-ceil(depth)::BIGINT]) / 2 AS upper_hinge,
        lower_hinge - 1.5 * (upper_hinge - lower_hinge) AS low, upper_hinge + 1.5 * (upper_hinge - lower_hinge) AS high
    FROM sorted
)
SELECT f.scope, f.subsc_type, n, min(duration) FILTER (duration >= low) AS lower_whisker, lower_hinge,
    median(duration) AS median, upper_hinge, max(duration) FILTER (duration <= high) AS upper_whisker,
    count(*) FILTER (duration NOT BETWEEN low AND high) AS outliers, 100 * outliers / n AS outlier_pct
FROM fences f JOIN scoped s ON f.scope = s.scope AND f.subsc_type IS NOT DISTINCT FROM s.subsc_type
GROUP BY f.scope, f.subsc_type, n, lower_hinge, upper_hinge
