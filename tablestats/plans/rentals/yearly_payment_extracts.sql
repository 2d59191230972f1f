WITH both_years AS (
    SELECT DISTINCT r.customer_id, p.amount, p.payment_date
    FROM payments p JOIN rentals r USING (rental_id) JOIN films f USING (film_id)
    WHERE year(p.payment_date) = 2005 AND f.rental_duration > 3 OR year(p.payment_date) = 2006 AND f.rental_duration <= 3
)
SELECT *, row_number() OVER (ORDER BY payment_date, customer_id, amount) AS position FROM both_years
