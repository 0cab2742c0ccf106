SELECT account_id, tier, credit_limit, rank() OVER w AS place, dense_rank() OVER w AS dense_place,
       percent_rank() OVER w AS relative_place,
       ntile(4) OVER (PARTITION BY tier ORDER BY credit_limit DESC, account_id) AS quartile
FROM accounts
WHERE credit_limit IS NOT NULL
WINDOW w AS (PARTITION BY tier ORDER BY credit_limit DESC)
