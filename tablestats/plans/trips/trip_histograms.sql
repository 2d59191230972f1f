WITH rides AS (
    SELECT duration,
        CASE WHEN regexp_full_match(start_date, '\d\d?/\d\d?/\d{4} \d\d:\d\d:\d\d')
            THEN try_strptime(start_date, '%m/%d/%Y %H:%M:%S') END AS start_clock,
        CASE WHEN regexp_full_match(end_date, '\d\d?/\d\d?/\d{4} \d\d:\d\d:\d\d')
            THEN try_strptime(end_date, '%m/%d/%Y %H:%M:%S') END AS end_clock
    FROM trips WHERE (duration IS NULL OR duration >= 0)
),
points AS (
    SELECT 'duration' AS variable, duration::BIGINT AS x FROM rides
    UNION ALL SELECT 'start_date', epoch(start_clock)::BIGINT + 5 * 3600 FROM rides
    UNION ALL SELECT 'end_date', epoch(end_clock)::BIGINT + 5 * 3600 FROM rides
),
bins AS (
    SELECT variable, count(x) AS n, min(x) AS low, max(x) - min(x) AS span, unnest(range(1, 31))::INT AS bin
    FROM points GROUP BY variable HAVING min(x) < max(x)
)
SELECT b.variable, bin, low + span * (bin - 1) / 30 AS lower_bound, low + span * bin / 30 AS upper_bound,
    count(x) AS trips, count(x) / (n * (span / 30)) AS density
FROM bins b
LEFT JOIN points p
    ON p.variable = b.variable AND 30 * (x - low) <= span * bin AND (bin = 1 OR 30 * (x - low) > span * (bin - 1))
GROUP BY b.variable, bin, n, low, span
