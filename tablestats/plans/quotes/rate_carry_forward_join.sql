WITH valid AS (
    SELECT market_id, symbol, trade_date, price
    FROM quotes QUALIFY row_number() OVER (PARTITION BY market_id, symbol, trade_date ORDER BY quote_id DESC) = 1
),
shares AS (FROM valid WHERE symbol = 'AVR'),
rates AS (FROM valid WHERE symbol = 'RATE' AND price IS NOT NULL)
SELECT s.market_id, s.trade_date, s.price, CASE WHEN r.trade_date = s.trade_date THEN r.price END AS rate_same_day,
    last_value(rate_same_day IGNORE NULLS) OVER (PARTITION BY s.market_id ORDER BY s.trade_date) AS rate_carried,
    r.price AS rate_as_of, r.trade_date AS rate_date
FROM shares s ASOF LEFT JOIN rates r ON r.market_id = s.market_id AND s.trade_date >= r.trade_date
