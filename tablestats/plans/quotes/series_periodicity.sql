WITH gaps AS (
    SELECT *, trade_date - lag(trade_date) OVER (PARTITION BY market_id, symbol ORDER BY trade_date) AS gap
    FROM (SELECT DISTINCT market_id, symbol, trade_date FROM quotes)
)
SELECT market_id, symbol, count(*) AS observations, min(trade_date) AS first_date, max(trade_date) AS last_date,
    median(gap) AS median_gap_days,
    CASE WHEN median(gap) > 92 THEN 'yearly' WHEN median(gap) > 31 THEN 'quarterly' WHEN median(gap) > 7 THEN 'monthly'
        WHEN median(gap) > 1 THEN 'weekly' WHEN median(gap) <= 1 THEN 'daily' END AS scale
FROM gaps
GROUP BY market_id, symbol
