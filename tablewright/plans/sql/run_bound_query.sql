SELECT o_orderkey, o_custkey, o_orderstatus, o_totalprice, o_orderdate::DATE AS order_day
FROM orders
WHERE o_orderstatus IN ('F', 'P', 'x'' OR ''1''=''1')
  AND o_orderdate::DATE BETWEEN DATE '1996-01-01' AND DATE '1997-12-31'
  AND ends_with(o_orderpriority, 'URGENT')
