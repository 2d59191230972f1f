WITH rides AS (FROM trips WHERE duration >= 0),
scoped AS (
    SELECT 'all' AS scope, NULL::BIGINT AS station_id, duration FROM rides
    UNION ALL SELECT 'station', strt_statn, duration FROM rides WHERE strt_statn IS NOT NULL
)
SELECT scope, station_id, unnest([0, 0.25, 0.5, 0.75, 0.99, 1]::DOUBLE[]) AS probability, count(*) AS n,
    unnest(quantile_cont(duration::DOUBLE, [0, 0.25, 0.5, 0.75, 0.99, 1])) AS quantile
FROM scoped
GROUP BY scope, station_id
