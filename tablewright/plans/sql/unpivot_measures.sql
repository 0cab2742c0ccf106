SELECT l_orderkey, l_linenumber::BIGINT AS l_linenumber, l_partkey,
       'l_discount' AS measure_name, l_discount AS measure_value
FROM lineitem
UNION ALL
SELECT l_orderkey, l_linenumber, l_partkey, 'l_tax', l_tax FROM lineitem
