WITH counts AS (
    SELECT subsc_type, IF(duration < 0, 0, least(greatest(ceil(duration / 140), 1), 26))::INT AS bin, count(*) AS found
    FROM trips WHERE duration IS NOT NULL AND subsc_type IS NOT NULL GROUP BY ALL
),
grid AS (
    SELECT *, unnest(range(27))::INT AS bin FROM (SELECT subsc_type, sum(found)::BIGINT AS n FROM counts GROUP BY ALL)
)
SELECT subsc_type, bin,
    IF(bin > 0, 140 * (bin - 1), NULL)::DOUBLE AS lower_bound, IF(bin < 26, 140 * bin, NULL)::DOUBLE AS upper_bound,
    n, coalesce(found, 0) AS trips, trips / n AS share, share / (upper_bound - lower_bound) AS density
FROM grid LEFT JOIN counts USING (subsc_type, bin)
