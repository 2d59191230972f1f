SELECT 'month' AS extract_name, * FROM quotes WHERE year(trade_date) = 2018 AND month(trade_date) = 6
UNION ALL SELECT 'range', * FROM quotes WHERE year(trade_date) = 2018 AND month(trade_date) BETWEEN 6 AND 8
UNION ALL SELECT 'after', * FROM quotes WHERE trade_date > DATE '2018-11-30'
UNION ALL SELECT 'listed', * FROM quotes WHERE trade_date IN (DATE '2018-07-31', DATE '2018-12-31')
