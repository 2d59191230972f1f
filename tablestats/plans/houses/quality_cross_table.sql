SELECT neighborhood, count(*) FILTER (exterqual = 'Po') AS po, count(*) FILTER (exterqual = 'Fa') AS fa,
    count(*) FILTER (exterqual = 'TA') AS ta, count(*) FILTER (exterqual = 'Gd') AS gd,
    count(*) FILTER (exterqual = 'Ex') AS ex, count(*) - po - fa - ta - gd - ex AS unlisted, count(*) AS houses
FROM houses
WHERE neighborhood IS NOT NULL
GROUP BY neighborhood
