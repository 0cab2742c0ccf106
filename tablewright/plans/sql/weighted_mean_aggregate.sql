WITH lines AS (
    SELECT *, coalesce(isfinite(l_discount) AND isfinite(l_quantity) AND l_quantity > 0, false) AS usable
    FROM lineitem
)
SELECT l_suppkey, count(*) FILTER (usable) AS used_lines, count(*) FILTER (NOT usable) AS skipped_lines,
       sum(l_discount * l_quantity) FILTER (usable) / sum(l_quantity) FILTER (usable) AS weighted_discount
FROM lines
GROUP BY l_suppkey
