WITH valid AS (
    SELECT market_id, symbol, trade_date, price
    FROM quotes QUALIFY row_number() OVER (PARTITION BY market_id, symbol, trade_date ORDER BY quote_id DESC) = 1
),
holdings(symbol, quantity) AS (VALUES ('AVR', 156), ('BLM', 2000), ('CDX', 378), ('DRN', 998), ('ELQ', 1983), ('FNT', 92468)),
latest AS (
    SELECT market_id, symbol, max(trade_date) AS price_date, list(price ORDER BY trade_date DESC) AS prices
    FROM valid WHERE price > 0 GROUP BY market_id, symbol
)
SELECT market_id, symbol, price_date, prices[1] AS price, quantity::BIGINT AS quantity, quantity * prices[1] AS holding_value,
    100 * holding_value / sum(holding_value) OVER (PARTITION BY market_id) AS weight_pct,
    100 * ln(prices[1] / prices[2]) AS last_return
FROM latest JOIN holdings USING (symbol)
