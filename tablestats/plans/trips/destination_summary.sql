SELECT end_statn, count(*) AS trips, count(duration) AS timed_trips, sum(duration)::BIGINT AS total_duration,
    avg(duration) AS mean_duration, min(duration) AS min_duration, max(duration) AS max_duration,
    stddev_samp(duration) AS sd_duration, var_samp(duration) AS var_duration,
    CASE WHEN bool_and(duration IS NOT NULL) THEN avg(duration) END AS strict_mean,
    CASE WHEN bool_and(duration IS NOT NULL) THEN max(duration) END AS strict_max
FROM trips
WHERE end_statn IS NOT NULL
GROUP BY end_statn
HAVING count(*) > 20
