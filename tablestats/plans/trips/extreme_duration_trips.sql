WITH rides AS (FROM trips WHERE strt_statn IS NOT NULL AND end_statn IS NOT NULL AND duration >= 0),
lists AS (
    SELECT 'longest' AS list, *, rank() OVER (ORDER BY duration DESC) AS place FROM rides QUALIFY place <= 5
    UNION ALL
    SELECT 'shortest', *, row_number() OVER (ORDER BY duration, seq_id) AS place FROM rides QUALIFY place <= 6
    UNION ALL
    SELECT 'shortest_positive', *, row_number() OVER (ORDER BY duration, seq_id) AS place
    FROM rides WHERE duration > 0 QUALIFY place <= 6
)
SELECT list, seq_id, place AS position, s.station AS start_station, e.station AS end_station, duration,
    duration / 86400 AS duration_days
FROM lists LEFT JOIN stations s ON s.id = strt_statn LEFT JOIN stations e ON e.id = end_statn
