WITH scores AS (
    SELECT estu_prgm_academico AS programme, mod_razona_cuantitat_punt AS score
    FROM exam_results WHERE programme IS NOT NULL AND score IS NOT NULL
),
spread AS (
    SELECT *, abs(score - avg(score) OVER peers) AS distance, stddev_samp(score) OVER peers AS unit, unnest([1, 2, 3]) AS k
    FROM scores WINDOW peers AS (PARTITION BY programme)
)
SELECT programme, k, count(*) AS n, max(score) - min(score) AS score_range, avg(distance) AS mean_abs_deviation,
    var_pop(score) AS var_population, var_samp(score) AS var_sample, stddev_samp(score) AS sd,
    stddev_samp(score) / nullif(avg(score), 0) AS variation, avg((distance <= (k + 1e-12) * unit)::INT) AS share_within,
    1 - 1 / (k * k) AS chebyshev_bound, [0.68, 0.95, 0.997][k]::DOUBLE AS empirical_rule
FROM spread
GROUP BY programme, k
HAVING min(score) < max(score)
