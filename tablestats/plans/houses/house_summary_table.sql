WITH numbers AS (
    SELECT id, column_name, x::DOUBLE AS x
    FROM houses UNPIVOT INCLUDE NULLS (x FOR column_name IN (
        mssubclass, lotfrontage, lotarea, overallqual, overallcond, yearbuilt, yearremodadd, masvnrarea, bsmtfinsf1,
        bsmtfinsf2, bsmtunfsf, totalbsmtsf, x1stflrsf, x2ndflrsf, lowqualfinsf, grlivarea, bsmtfullbath, bsmthalfbath,
        fullbath, halfbath, bedroom, kitchen, totrmsabvgrd, fireplaces, garageyrblt, garagecars, garagearea, wooddecksf,
        openporchsf, enclosedporch, x3ssnporch, screenporch, poolarea, miscval, mosold, yrsold, saleprice
    ))
),
texts AS (
    FROM (SELECT COLUMNS(* EXCLUDE id)::VARCHAR FROM houses) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    WHERE column_name NOT IN (SELECT column_name FROM numbers)
)
SELECT column_name, unnest(['nulls', 'min', 'q1', 'median', 'mean', 'q3', 'max']) AS statistic, NULL::VARCHAR AS level,
    'int' AS data_type,
    unnest([count(*) - count(x), min(x), quantile_cont(x, 0.25), median(x), avg(x), quantile_cont(x, 0.75), max(x)]) AS result
FROM numbers GROUP BY column_name
UNION ALL SELECT column_name, 'nulls', NULL, 'string', count(*) - count(cell) FROM texts GROUP BY column_name
UNION ALL SELECT column_name, 'count', cell, 'string', count(*) FROM texts WHERE cell IS NOT NULL GROUP BY column_name, cell
