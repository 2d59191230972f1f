WITH valid AS (
    SELECT market_id, symbol, trade_date, price
    FROM quotes QUALIFY row_number() OVER (PARTITION BY market_id, symbol, trade_date ORDER BY quote_id DESC) = 1
),
b AS (SELECT market_id, trade_date, price AS blm, symbol AS left_symbol FROM valid WHERE symbol = 'BLM'),
c AS (SELECT market_id, trade_date, price AS cdx, symbol AS right_symbol FROM valid WHERE symbol = 'CDX'),
merges AS (
    SELECT 'outer' AS join_type, * FROM b FULL JOIN c USING (market_id, trade_date)
    UNION ALL SELECT 'inner', * FROM b JOIN c USING (market_id, trade_date)
    UNION ALL SELECT 'left', * FROM b LEFT JOIN c USING (market_id, trade_date)
    UNION ALL SELECT 'right', * FROM b RIGHT JOIN c USING (market_id, trade_date)
)
SELECT market_id, join_type, trade_date, blm, cdx, blm + cdx AS total,
    if(left_symbol IS NULL, 0, blm) + if(right_symbol IS NULL, 0, cdx) AS filled_total
FROM merges
