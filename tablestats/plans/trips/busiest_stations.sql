WITH rides AS (
    FROM trips WHERE strt_statn IS NOT NULL AND end_statn IS NOT NULL AND (duration IS NULL OR duration >= 0)
),
ends AS (SELECT 'start' AS direction, strt_statn AS id FROM rides UNION ALL SELECT 'end', end_statn FROM rides)
SELECT direction, station, count(*) AS trips, rank() OVER (PARTITION BY direction ORDER BY count(*) DESC) AS station_rank
FROM ends LEFT JOIN stations USING (id)
GROUP BY direction, station
QUALIFY station_rank <= CASE direction WHEN 'start' THEN 5 ELSE 3 END
