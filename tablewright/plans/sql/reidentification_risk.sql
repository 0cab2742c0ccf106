SELECT known_columns, count(*) AS group_count, min(size) AS smallest_group, count(*) FILTER (size = 1) AS unique_rows,
       coalesce(sum(size) FILTER (size < 5), 0)::BIGINT AS rows_at_risk
FROM (
    SELECT concat_ws(',', if(grouping(branch_id) = 0, 'branch_id', NULL), if(grouping(tier) = 0, 'tier', NULL),
                     if(grouping(credit_limit) = 0, 'credit_limit', NULL),
                     if(grouping(opened_on) = 0, 'opened_on', NULL)) AS known_columns,
           count(*) AS size
    FROM accounts GROUP BY CUBE (branch_id, tier, credit_limit, opened_on)
)
WHERE known_columns <> '' GROUP BY known_columns
