SELECT 'rental_required' AS rule, payment_id AS row_id, 'payments' AS table_name, NULL::BIGINT AS group_size
FROM payments WHERE rental_id IS NULL
UNION ALL
SELECT 'rental_exists', payment_id, 'payments', NULL
FROM payments WHERE rental_id IS NOT NULL AND rental_id NOT IN (SELECT rental_id FROM rentals)
UNION ALL
SELECT 'payment_unique', payment_id, 'payments', count(*) OVER (PARTITION BY rental_id, amount, payment_date) AS size
FROM payments WHERE rental_id IS NOT NULL QUALIFY size > 1
UNION ALL
SELECT 'film_exists', rental_id, 'rentals', NULL FROM rentals WHERE film_id NOT IN (SELECT film_id FROM films)
UNION ALL
SELECT 'title_unique', film_id, 'films', count(*) OVER (PARTITION BY title) AS size FROM films QUALIFY size > 1
