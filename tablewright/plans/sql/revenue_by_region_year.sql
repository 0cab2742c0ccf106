SELECT r_name, year(o_orderdate) AS order_year, count(*) AS line_count,
       sum(TRY_CAST(l_extendedprice::VARCHAR AS DECIMAL(12,2))
           * (1 - TRY_CAST(l_discount::VARCHAR AS DECIMAL(4,2))))::DECIMAL(38,4) AS revenue
FROM lineitem
JOIN orders ON o_orderkey = l_orderkey
JOIN customer ON c_custkey = o_custkey
JOIN nation ON n_nationkey = c_nationkey
JOIN region ON r_regionkey = n_regionkey
GROUP BY ALL
