WITH rides AS (SELECT *, 2014 - birth_date::BIGINT AS age FROM trips WHERE (duration IS NULL OR duration >= 0)),
scoped AS (
    SELECT 'all' AS scope, NULL::BIGINT AS station_id, seq_id, age FROM rides
    UNION ALL SELECT 'station', strt_statn, seq_id, age FROM rides WHERE strt_statn IS NOT NULL
),
counted AS (SELECT *, count(age) OVER (PARTITION BY scope, station_id, age) AS copies FROM scoped)
SELECT scope, station_id, count(*) AS trips, 100 * (count(*) - count(age)) / count(*) AS missing_pct,
    median(age) AS median_age, first(age ORDER BY copies DESC, seq_id) AS mode_age, nullif(max(copies), 0) AS mode_trips
FROM counted
GROUP BY scope, station_id
