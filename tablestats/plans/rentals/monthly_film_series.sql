WITH counts AS (SELECT film_id, date_trunc('month', rental_date)::DATE AS period, count(*) AS n FROM rentals GROUP BY ALL),
grid AS (
    SELECT film_id, unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH))::DATE AS period
    FROM counts GROUP BY film_id
)
SELECT film_id, period, (row_number() OVER (PARTITION BY film_id ORDER BY period))::INT AS t,
    month(period)::INT AS season, coalesce(n, 0) AS rentals
FROM grid LEFT JOIN counts USING (film_id, period)
