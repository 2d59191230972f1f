WITH valid AS (
    SELECT market_id, symbol, trade_date, price
    FROM quotes QUALIFY row_number() OVER (PARTITION BY market_id, symbol, trade_date ORDER BY quote_id DESC) = 1
),
last_two_years AS (
    FROM valid QUALIFY dense_rank() OVER (PARTITION BY market_id, symbol ORDER BY year(trade_date) DESC) <= 2
)
SELECT 'first_months' AS selection, * FROM valid
QUALIFY dense_rank() OVER (PARTITION BY market_id, symbol ORDER BY last_day(trade_date)) <= 5
UNION ALL SELECT 'last_months', * FROM valid
QUALIFY dense_rank() OVER (PARTITION BY market_id, symbol ORDER BY last_day(trade_date) DESC) <= 5
UNION ALL SELECT 'last_year', * FROM valid
QUALIFY year(trade_date) = max(year(trade_date)) OVER (PARTITION BY market_id, symbol)
UNION ALL SELECT 'first_rows', * FROM valid
QUALIFY row_number() OVER (PARTITION BY market_id, symbol ORDER BY trade_date) <= 2
UNION ALL SELECT 'nested', * FROM last_two_years
QUALIFY dense_rank() OVER (PARTITION BY market_id, symbol ORDER BY last_day(trade_date)) <= 5
