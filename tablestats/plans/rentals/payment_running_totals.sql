SELECT payment_id, (sum(amount) OVER overall)::DECIMAL(18, 2) AS running_sum,
    (sum(amount) OVER overall)::DOUBLE / count(*) OVER overall AS running_mean,
    lag(amount) OVER overall AS previous_amount,
    (sum(amount) OVER customer)::DECIMAL(18, 2) AS customer_running_sum,
    lag(amount) OVER customer AS customer_previous_amount
FROM payments
WINDOW overall AS (ORDER BY payment_date, payment_id),
    customer AS (PARTITION BY customer_id ORDER BY payment_date, payment_id)
