WITH valid AS (
    SELECT market_id, symbol, trade_date, price
    FROM quotes QUALIFY row_number() OVER (PARTITION BY market_id, symbol, trade_date ORDER BY quote_id DESC) = 1
)
SELECT market_id, symbol, count(*) AS n, avg(price) AS arithmetic_mean, geomean(price) AS geometric_mean,
    first(price ORDER BY trade_date) AS first_price, last(price ORDER BY trade_date) AS last_price,
    pow(last_price / first_price, 1 / nullif(n - 1, 0)) - 1 AS growth_rate
FROM valid
WHERE price > 0
GROUP BY market_id, symbol
