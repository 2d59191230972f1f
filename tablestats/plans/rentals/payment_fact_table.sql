WITH dated AS (SELECT *, dense_rank() OVER (ORDER BY payment_date::DATE) AS date_id FROM payments)
SELECT date_id, store_id, row_number() OVER (ORDER BY date_id, store_id) AS fact_id,
    sum(amount)::DECIMAL(18, 2) AS amount, count(*) AS payments
FROM dated JOIN rentals USING (rental_id)
GROUP BY date_id, store_id
