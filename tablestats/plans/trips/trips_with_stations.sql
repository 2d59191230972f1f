SELECT seq_id, duration,
    s.station AS start_station_station, s.municipal AS start_station_municipal, s.lat AS start_station_lat,
    s.lng AS start_station_lng, s.status AS start_station_status,
    e.station AS end_station_station, e.municipal AS end_station_municipal, e.lat AS end_station_lat,
    e.lng AS end_station_lng, e.status AS end_station_status
FROM trips LEFT JOIN stations s ON s.id = strt_statn LEFT JOIN stations e ON e.id = end_statn
WHERE strt_statn IS NOT NULL AND end_statn IS NOT NULL AND (duration IS NULL OR duration >= 0)
