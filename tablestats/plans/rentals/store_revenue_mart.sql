WITH stores AS (SELECT store_id, min(store_address) AS address FROM rentals GROUP BY store_id),
takings AS (
    SELECT r.store_id, year(p.payment_date)::INT AS payment_year, sum(p.amount)::DECIMAL(18, 2) AS amount
    FROM payments p JOIN rentals r USING (rental_id)
    WHERE year(p.payment_date) IN (2005, 2006)
    GROUP BY ALL
)
SELECT store_id, payment_year, address, amount,
    row_number() OVER (ORDER BY amount DESC, store_id, payment_year) AS position
FROM takings JOIN stores USING (store_id)
