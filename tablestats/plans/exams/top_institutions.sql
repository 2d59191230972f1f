SELECT estu_inst_municipio AS town, inst_nombre_institucion AS institution, count(*) AS candidates,
    sum(mod_razona_cuantitat_punt) / count(*) AS mean_score,
    rank() OVER (PARTITION BY town ORDER BY mean_score DESC) AS town_rank
FROM exam_results
WHERE inst_caracter_academico = 'TÉCNICA PROFESIONAL'
    AND town IS NOT NULL AND institution IS NOT NULL AND mod_razona_cuantitat_punt IS NOT NULL
GROUP BY town, institution
QUALIFY town_rank <= 3
