WITH rides AS (
    SELECT strt_statn AS station_id,
        CASE WHEN regexp_full_match(start_date, '\d\d?/\d\d?/\d{4} \d\d:\d\d:\d\d')
            THEN try_strptime(start_date, '%m/%d/%Y %H:%M:%S') END AS clock,
        CASE WHEN isodow(clock) > 5 THEN 'Weekend' ELSE 'Weekday' END AS day_type, hour(clock)::INT AS start_hour
    FROM trips WHERE (duration IS NULL OR duration >= 0)
),
grid AS (
    SELECT *, unnest(range(24))::INT AS start_hour
    FROM (SELECT id AS station_id, unnest(['Weekday', 'Weekend']) AS day_type FROM stations)
)
SELECT station_id, day_type, start_hour, count(clock) AS trips,
    count(clock) / nullif(sum(count(clock)) OVER (PARTITION BY station_id), 0) AS station_share
FROM grid LEFT JOIN rides USING (station_id, day_type, start_hour)
GROUP BY station_id, day_type, start_hour
