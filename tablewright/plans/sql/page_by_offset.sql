SELECT row_number() OVER (ORDER BY o_totalprice DESC NULLS LAST, o_orderkey) AS row_no,
       o_orderkey, o_custkey, o_totalprice
FROM orders
QUALIFY row_no BETWEEN 41 AND 60
