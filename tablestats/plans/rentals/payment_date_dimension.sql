SELECT calendar_date, row_number() OVER (ORDER BY calendar_date) AS date_id,
    year(calendar_date)::INT AS date_year, quarter(calendar_date)::INT AS date_quarter,
    month(calendar_date)::INT AS date_month, day(calendar_date)::INT AS date_day,
    (dayofweek(calendar_date) + 1)::INT AS date_weekday
FROM (SELECT DISTINCT payment_date::DATE AS calendar_date FROM payments)
