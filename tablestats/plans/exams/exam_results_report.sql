WITH scores AS (
    FROM exam_results UNPIVOT INCLUDE NULLS (
        score FOR module IN (mod_razona_cuantitat_punt, mod_lectura_critica_punt, mod_comuni_escrita_punt)
    )
),
technical AS (FROM scores WHERE estu_estado = 'PUBLICAR' AND estu_nivel_prgm_academico = 'TÉCNICO PROFESIONAL'),
sorted AS (
    SELECT module, list(score::DOUBLE ORDER BY score) AS v, count(*) AS n, ((count(*) + 3) // 2) / 2 AS depth
    FROM technical WHERE score IS NOT NULL GROUP BY module
),
fences AS (
    SELECT module, n, (v[floor(depth)::BIGINT] + v[ceil(depth)::BIGINT]) / 2 AS lower_hinge,
        (v[-floor(depth)::BIGINT] + v[-ceil(depth)::BIGINT]) / 2 AS upper_hinge,
        lower_hinge - 1.5 * (upper_hinge - lower_hinge) AS low, upper_hinge + 1.5 * (upper_hinge - lower_hinge) AS high
    FROM sorted
)
SELECT module, count(estu_consecutivo) AS candidates, count(estu_consecutivo) - count(score) AS missing,
    avg(score) AS mean, stddev_samp(score) AS sd, min(score) AS min_score, max(score) AS max_score,
    count(*) FILTER (score NOT BETWEEN low AND high) AS outliers
FROM (VALUES ('mod_razona_cuantitat_punt'), ('mod_lectura_critica_punt'), ('mod_comuni_escrita_punt')) modules(module)
LEFT JOIN technical USING (module) LEFT JOIN fences USING (module)
GROUP BY module
