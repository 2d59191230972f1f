WITH months AS (
    SELECT area_id, date_trunc('month', mes)::DATE AS period, avg(unemployment_rate) AS additive,
        avg(employed) AS multiplicative
    FROM (SELECT DISTINCT * FROM employment) GROUP BY ALL
),
grid AS (
    SELECT area_id, unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH))::DATE AS period
    FROM months GROUP BY area_id
),
trends AS (
    SELECT *, CASE WHEN count(observed) OVER (series ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING) = 13
        THEN (lag(observed, 6) OVER series + lead(observed, 6) OVER series) / 24
            + sum(observed) OVER (series ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING) / 12 END AS trend
    FROM (FROM grid LEFT JOIN months USING (area_id, period))
        UNPIVOT INCLUDE NULLS (observed FOR kind IN (additive, multiplicative))
    WINDOW series AS (PARTITION BY area_id, kind ORDER BY period)
),
detrended AS (
    SELECT *, month(period) AS season, if(kind = 'additive', observed - trend, observed / nullif(trend, 0)) AS rest
    FROM trends
),
effects AS (SELECT area_id, kind, season, avg(rest) AS effect FROM detrended GROUP BY ALL),
seasons AS (
    SELECT *, CASE WHEN count(effect) OVER series = 12 THEN
        if(kind = 'additive', effect - avg(effect) OVER series, effect / nullif(avg(effect) OVER series, 0)) END AS seasonal
    FROM effects WINDOW series AS (PARTITION BY area_id, kind)
)
SELECT area_id, kind, period, observed, trend, seasonal,
    if(kind = 'additive', rest - seasonal, rest / nullif(seasonal, 0)) AS remainder
FROM detrended JOIN seasons USING (area_id, kind, season)
