WITH usable AS (
    FROM houses
    WHERE lotfrontage IS NOT NULL AND masvnrarea IS NOT NULL AND garageyrblt IS NOT NULL
        AND electrical IN ('Mix', 'FuseP', 'FuseF', 'FuseA', 'SBrkr') AND (lotarea IS NULL OR lotarea <= 20000)
),
points AS (FROM usable UNPIVOT (x FOR variable IN (lotarea, yearbuilt, yearremodadd)) WHERE saleprice IS NOT NULL)
SELECT variable, count(x) AS n,
    CASE WHEN min(x) < max(x) AND min(saleprice) < max(saleprice) THEN corr(saleprice, x) END AS correlation,
    CASE WHEN min(x) < max(x) THEN regr_slope(saleprice, x) END AS slope,
    CASE WHEN min(x) < max(x) THEN regr_intercept(saleprice, x) END AS intercept
FROM (VALUES ('lotarea'), ('yearbuilt'), ('yearremodadd')) variables(variable) LEFT JOIN points USING (variable)
GROUP BY variable
