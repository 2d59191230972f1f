WITH valid AS (
    SELECT market_id, symbol, trade_date, price
    FROM quotes QUALIFY row_number() OVER (PARTITION BY market_id, symbol, trade_date ORDER BY quote_id DESC) = 1
),
grid AS (
    SELECT market_id, symbol, trade_date, price, CASE WHEN price IS NOT NULL THEN trade_date END AS priced_on
    FROM (SELECT DISTINCT market_id, symbol FROM valid)
    JOIN (SELECT DISTINCT market_id, trade_date FROM valid) USING (market_id)
    LEFT JOIN (FROM valid WHERE price > 0) USING (market_id, symbol, trade_date)
),
neighbours AS (
    SELECT *, last_value(price IGNORE NULLS) OVER earlier AS forward_fill, max(priced_on) OVER earlier AS earlier_date,
        last_value(price IGNORE NULLS) OVER later AS backward_fill, min(priced_on) OVER later AS later_date
    FROM grid
    WINDOW earlier AS (PARTITION BY market_id, symbol ORDER BY trade_date),
        later AS (PARTITION BY market_id, symbol ORDER BY trade_date DESC)
)
SELECT market_id, symbol, trade_date, price, forward_fill, backward_fill,
    CASE WHEN price IS NOT NULL OR count(*) FILTER (price IS NULL) OVER (PARTITION BY market_id, symbol, earlier_date) <= 3
        THEN forward_fill END AS limited_fill,
    coalesce(price, forward_fill + (backward_fill - forward_fill) * (trade_date - earlier_date)
        / nullif(later_date - earlier_date, 0)) AS interpolated
FROM neighbours
