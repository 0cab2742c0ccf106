WITH totals AS (
    SELECT l_returnflag, count(*) AS line_count,
           sum(TRY_CAST(l_extendedprice::VARCHAR AS DECIMAL(12,2))
               * (1 - TRY_CAST(l_discount::VARCHAR AS DECIMAL(4,2))))::DECIMAL(38,4) AS net_total,
           sum(TRY_CAST(l_quantity::VARCHAR AS DECIMAL(12,2))) AS quantity_total
    FROM lineitem
    GROUP BY l_returnflag
)
SELECT *, net_total::DOUBLE / nullif(quantity_total, 0)::DOUBLE AS net_per_unit FROM totals
