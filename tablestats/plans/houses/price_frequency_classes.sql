WITH years AS (
    SELECT yrsold, count(saleprice) AS n, min(saleprice)::BIGINT AS low, max(saleprice) - low AS span,
        floor(log2(n + 0.5))::BIGINT + 1 AS k
    FROM houses WHERE yrsold IS NOT NULL GROUP BY yrsold HAVING min(saleprice) < max(saleprice)
),
classes AS (
    SELECT y.yrsold, n, class_no, low + span * (class_no - 1) / k AS lower_bound, low + span * class_no / k AS upper_bound,
        low + span * (class_no - 0.5) / k AS midpoint, count(saleprice) AS frequency
    FROM (SELECT *, unnest(range(1, k + 1))::INT AS class_no FROM years) y
    LEFT JOIN houses h ON h.yrsold = y.yrsold AND k * (saleprice - low) <= span * class_no
        AND (class_no = 1 OR k * (saleprice - low) > span * (class_no - 1))
    GROUP BY y.yrsold, n, class_no, low, span, k
),
centred AS (
    SELECT *, frequency / n AS relative_frequency, sum(frequency * midpoint) OVER (PARTITION BY yrsold) / n AS grouped_mean
    FROM classes
)
SELECT * EXCLUDE n, sqrt(sum(frequency * (midpoint - grouped_mean) ^ 2) OVER (PARTITION BY yrsold) / (n - 1)) AS grouped_sd
FROM centred
