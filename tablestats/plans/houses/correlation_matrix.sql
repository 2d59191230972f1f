WITH numbers AS (
    SELECT id, column_name, x::DOUBLE AS x
    FROM houses UNPIVOT INCLUDE NULLS (x FOR column_name IN (
        mssubclass, lotfrontage, lotarea, overallqual, overallcond, yearbuilt, yearremodadd, masvnrarea, bsmtfinsf1,
        bsmtfinsf2, bsmtunfsf, totalbsmtsf, x1stflrsf, x2ndflrsf, lowqualfinsf, grlivarea, bsmtfullbath, bsmthalfbath,
        fullbath, halfbath, bedroom, kitchen, totrmsabvgrd, fireplaces, garageyrblt, garagecars, garagearea, wooddecksf,
        openporchsf, enclosedporch, x3ssnporch, screenporch, poolarea, miscval, mosold, yrsold, saleprice
    ))
)
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.x + b.x) AS n,
    CASE WHEN regr_sxx(a.x, b.x) > 0 AND regr_syy(a.x, b.x) > 0 THEN corr(a.x, b.x) END AS correlation
FROM numbers a JOIN numbers b USING (id)
GROUP BY column_a, column_b
