WITH versions AS (
    SELECT account_id, count(*) FILTER (side = 'replica') AS in_replica, count(*) FILTER (side = 'master') AS in_master
    FROM (SELECT 'replica' AS side, * FROM accounts_replica UNION ALL BY NAME SELECT 'master' AS side, * FROM accounts)
    GROUP BY account_id, branch_id, credit_limit, email, holder_name, status, tier
)
SELECT account_id - (account_id % 10 + 10) % 10 AS range_start, sum(in_replica)::BIGINT AS replica_rows,
       sum(in_master)::BIGINT AS master_rows, bool_and(in_replica = in_master) AS is_equal
FROM versions
GROUP BY 1
