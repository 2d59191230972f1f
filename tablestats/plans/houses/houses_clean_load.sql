WITH coded AS (
    SELECT *, CASE WHEN neighborhood IS NOT NULL THEN dense_rank() OVER (ORDER BY neighborhood NULLS LAST) END AS code
    FROM houses
)
SELECT id, lotfrontage,
    CASE WHEN lotshape IN ('IR3', 'IR2', 'IR1', 'Reg') THEN lotshape END AS lotshape,
    CASE WHEN alley IN ('Pave', 'Grvl') THEN alley ELSE 'NA' END AS alley,
    electrical,
    CASE WHEN bsmtexposure IN ('No', 'Mn', 'Av', 'Gd') THEN bsmtexposure ELSE 'NA' END AS bsmtexposure,
    CASE WHEN fireplacequ IN ('Po', 'Fa', 'TA', 'Gd', 'Ex') THEN fireplacequ ELSE 'NA' END AS fireplacequ,
    CASE WHEN garagetype IN ('NA', 'Detchd', 'CarPort', 'BuiltIn', 'Basment', 'Attchd', '2Types')
        THEN garagetype END AS garagetype,
    CASE WHEN poolqc IN ('Po', 'Fa', 'TA', 'Gd', 'Ex') THEN poolqc ELSE 'NA' END AS poolqc,
    CASE WHEN fence IN ('MnWw', 'GdWo', 'MnPrv', 'GdPrv') THEN fence ELSE 'NA' END AS fence,
    CASE WHEN overallqual BETWEEN 1 AND 10 THEN overallqual END AS overallqual_code,
    list_position(['Po', 'Fa', 'TA', 'Gd', 'Ex'], exterqual) AS exterqual_code,
    list_position(['NA', 'Po', 'Fa', 'TA', 'Gd', 'Ex'], bsmtqual) AS bsmtqual_code,
    coalesce(list_position(['NA', 'Po', 'Fa', 'TA', 'Gd', 'Ex'], garagequal), 1) AS garagequal_code,
    code::INT AS neighborhood_code,
    CASE WHEN yearbuilt BETWEEN 1 AND 9999 THEN make_date(yearbuilt, 1, 1) END AS yearbuilt,
    CASE WHEN yearremodadd BETWEEN 1 AND 9999 THEN make_date(yearremodadd, 1, 1) END AS yearremodadd,
    CASE WHEN yrsold BETWEEN 1 AND 9999 AND mosold BETWEEN 1 AND 12 THEN make_date(yrsold, mosold, 1) END AS datesold,
    saleprice
FROM coded
WHERE lotfrontage IS NOT NULL AND masvnrarea IS NOT NULL AND garageyrblt IS NOT NULL
    AND electrical IN ('Mix', 'FuseP', 'FuseF', 'FuseA', 'SBrkr')
