WITH revenue AS (
    SELECT n_nationkey AS nation_key, year(o_orderdate)::INT AS order_year, n_name AS nation, r_name AS region,
        count(*) AS line_count, sum(l_extendedprice) FILTER (isfinite(l_extendedprice)) AS amount
    FROM lineitem
    JOIN orders ON l_orderkey = o_orderkey
    JOIN customer ON o_custkey = c_custkey
    JOIN nation ON c_nationkey = n_nationkey
    JOIN region ON n_regionkey = r_regionkey
    WHERE year(o_orderdate) IN (1995, 1996)
    GROUP BY 1, 2, 3, 4
)
SELECT *, row_number() OVER (ORDER BY amount DESC NULLS LAST, nation_key, order_year) AS position FROM revenue
