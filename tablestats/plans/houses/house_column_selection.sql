SELECT saleprice AS price, id, overallqual, overallcond, yearbuilt, yearremodadd, garagetype, garageyrblt, garagefinish,
    garagecars, garagearea, enclosedporch, x3ssnporch, screenporch, bsmtfullbath, bsmthalfbath, fullbath, halfbath,
    x1stflrsf, x2ndflrsf
FROM houses
WHERE mosold BETWEEN 11 AND 12 AND (saleprice >= 200000 OR kitchenqual = 'Gd' OR kitchenqual = 'Ex')
