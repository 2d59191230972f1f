SELECT id AS station_id, station, municipal, duration, count(*) AS longest_trips
FROM stations JOIN trips ON id = strt_statn OR id = end_statn
WHERE duration = (SELECT max(duration) FROM trips)
GROUP BY ALL
