SELECT payment_date::DATE AS payment_day, store_id, sum(amount)::DECIMAL(18, 2) AS amount, count(*) AS payments,
    count(DISTINCT coalesce(year(last_update)::VARCHAR, 'undated'))::INT AS batches
FROM payments JOIN rentals USING (rental_id)
GROUP BY ALL
