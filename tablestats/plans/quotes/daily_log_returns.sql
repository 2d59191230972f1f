WITH valid AS (
    SELECT market_id, symbol, trade_date, price
    FROM quotes QUALIFY row_number() OVER (PARTITION BY market_id, symbol, trade_date ORDER BY quote_id DESC) = 1
)
SELECT *, (trade_date - lag(trade_date) OVER series)::INT AS gap_days,
    100 * ln(price / lag(price) OVER series) AS log_return, 100 * (price / lag(price) OVER series - 1) AS simple_return
FROM valid
WHERE price > 0
WINDOW series AS (PARTITION BY market_id, symbol ORDER BY trade_date)
