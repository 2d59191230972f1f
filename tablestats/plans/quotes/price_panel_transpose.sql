WITH valid AS (
    SELECT market_id, symbol, trade_date, price
    FROM quotes QUALIFY row_number() OVER (PARTITION BY market_id, symbol, trade_date ORDER BY quote_id DESC) = 1
)
SELECT market_id, trade_date, max(price) FILTER (symbol = 'AVR') AS avr, max(price) FILTER (symbol = 'BLM') AS blm,
    max(price) FILTER (symbol = 'CDX') AS cdx, max(price) FILTER (symbol = 'DRN') AS drn,
    max(price) FILTER (symbol = 'ELQ') AS elq, max(price) FILTER (symbol = 'FNT') AS fnt
FROM valid
WHERE symbol IN ('AVR', 'BLM', 'CDX', 'DRN', 'ELQ', 'FNT')
GROUP BY market_id, trade_date
