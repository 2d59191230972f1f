WITH rides AS (
    SELECT trips.*, municipal,
        CASE WHEN regexp_full_match(start_date, '\d\d?/\d\d?/\d{4} \d\d:\d\d:\d\d')
            THEN try_strptime(start_date, '%m/%d/%Y %H:%M:%S') END AS clock
    FROM trips LEFT JOIN stations ON strt_statn = id
    WHERE (duration IS NULL OR duration >= 0)
),
levels AS (
    SELECT 'gender' AS dimension, gender AS level FROM rides
    UNION ALL SELECT 'subsc_type', subsc_type FROM rides
    UNION ALL SELECT 'municipal', municipal FROM rides WHERE strt_statn IS NOT NULL AND end_statn IS NOT NULL
    UNION ALL SELECT 'day_type', CASE WHEN isodow(clock) > 5 THEN 'Weekend' WHEN isodow(clock) <= 5 THEN 'Weekday' END
        FROM rides
    UNION ALL SELECT 'rush', CASE WHEN hour(clock) BETWEEN 6 AND 9 OR hour(clock) BETWEEN 16 AND 19 THEN 'Rush hour'
        WHEN clock IS NOT NULL THEN 'Not rush hour' END FROM rides
    UNION ALL SELECT 'season', CASE WHEN month(clock) IN (3, 4, 5) THEN 'spring' WHEN month(clock) IN (6, 7, 8) THEN 'summer'
        WHEN month(clock) IN (9, 10, 11) THEN 'fall' WHEN clock IS NOT NULL THEN 'winter' END FROM rides
    UNION ALL SELECT 'hour', hour(clock)::VARCHAR FROM rides
)
SELECT dimension, level, count(*) AS trips, count(*) / sum(count(*)) OVER (PARTITION BY dimension) AS share
FROM levels
GROUP BY dimension, level
