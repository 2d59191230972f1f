WITH scores AS (
    FROM exam_results UNPIVOT INCLUDE NULLS (
        score FOR module IN (mod_razona_cuantitat_punt, mod_lectura_critica_punt, mod_comuni_escrita_punt)
    )
),
placed AS (
    SELECT estu_nivel_prgm_academico AS study_level, module, score, count(*) OVER peers AS n,
        score - avg(score) OVER peers AS deviation, abs(score - median(score) OVER peers) AS distance,
        row_number() OVER (peers ORDER BY score) AS place
    FROM scores WHERE score IS NOT NULL
    WINDOW peers AS (PARTITION BY estu_nivel_prgm_academico, module)
)
SELECT study_level, module, n, avg(score) AS mean, stddev_samp(score) AS sd, median(score) AS median,
    avg(score) FILTER (place > n // 10 AND place <= n - n // 10) AS trimmed_mean, 1.4826 * median(distance) AS mad,
    min(score) AS min_score, max(score) AS max_score, max(score) - min(score) AS score_range,
    CASE WHEN score_range > 0 THEN avg(deviation ^ 3) / sd ^ 3 END AS skew,
    CASE WHEN score_range > 0 THEN avg(deviation ^ 4) / sd ^ 4 - 3 END AS kurtosis, sd / sqrt(n) AS std_error
FROM placed
GROUP BY study_level, module, n
