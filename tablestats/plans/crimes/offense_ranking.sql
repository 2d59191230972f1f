SELECT offense_code_group, count(*) AS crimes, count(DISTINCT incident_number) AS incidents,
    count(*) / sum(count(*)) OVER () AS share,
    row_number() OVER (ORDER BY count(*) DESC, offense_code_group NULLS LAST) AS position
FROM crimes
GROUP BY offense_code_group
