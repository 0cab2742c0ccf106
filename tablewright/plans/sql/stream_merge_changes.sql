WITH winners AS (
    SELECT * FROM account_changes
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT account_id, holder_name, branch_id, tier, status, credit_limit,
       change_id AS last_change_id, changed_at AS last_changed_at
FROM winners
WHERE op <> 'D'
UNION ALL
SELECT account_id, holder_name, branch_id, tier, status, credit_limit, NULL, NULL
FROM accounts ANTI JOIN winners USING (account_id)
