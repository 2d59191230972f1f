WITH valid AS (
    SELECT market_id, symbol, trade_date, price
    FROM quotes QUALIFY row_number() OVER (PARTITION BY market_id, symbol, trade_date ORDER BY quote_id DESC) = 1
),
shares AS (SELECT *, count(DISTINCT symbol) OVER (PARTITION BY market_id) AS listed FROM valid WHERE symbol <> 'RATE'),
dates AS (
    SELECT market_id, trade_date, count(price)::INT AS priced_shares, count(price) = max(listed) AS complete
    FROM shares GROUP BY market_id, trade_date
)
FROM dates d
WHERE EXISTS (FROM dates e WHERE e.market_id = d.market_id AND e.complete AND e.trade_date <= d.trade_date)
    AND EXISTS (FROM dates l WHERE l.market_id = d.market_id AND l.complete AND l.trade_date >= d.trade_date)
