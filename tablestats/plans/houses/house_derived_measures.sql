SELECT id, saleprice / nullif(grlivarea, 0) AS price_per_sqft,
    CASE WHEN price_per_sqft > 0 THEN ln(price_per_sqft) END AS log_price_per_sqft,
    CASE WHEN saleprice > 0 THEN log10(saleprice) END AS log10_price,
    round_even(saleprice / 1000, 0)::BIGINT AS price_thousands,
    CASE WHEN lotarea >= 0 THEN sqrt(lotarea) END AS lot_side,
    floor((yearbuilt::BIGINT - 1970) / 10)::BIGINT AS decade,
    yearbuilt::BIGINT - 1970 - 10 * "decade" AS year_in_decade,
    abs(x1stflrsf / nullif(grlivarea, 0) + x2ndflrsf / nullif(grlivarea, 0) - 1) < 1.5e-8 AS floors_add_up
FROM houses
