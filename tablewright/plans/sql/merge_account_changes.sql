WITH winners AS (
    SELECT * FROM account_changes
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT account_id, w.holder_name, a.email, w.branch_id, w.tier, w.status, w.credit_limit,
       w.change_id AS last_change_id
FROM winners w LEFT JOIN accounts a USING (account_id)
WHERE w.op <> 'D'
UNION ALL
SELECT account_id, holder_name, email, branch_id, tier, status, credit_limit, NULL
FROM accounts ANTI JOIN winners USING (account_id)
