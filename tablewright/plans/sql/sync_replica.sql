WITH compared AS (
    SELECT account_id,
           CASE WHEN r.account_id IS NULL THEN 'added' WHEN a.account_id IS NULL THEN 'removed'
                ELSE 'changed' END AS change_type,
           concat_ws(',',
               CASE WHEN a.branch_id IS DISTINCT FROM r.branch_id THEN 'branch_id' END,
               CASE WHEN a.credit_limit IS DISTINCT FROM r.credit_limit THEN 'credit_limit' END,
               CASE WHEN a.email IS DISTINCT FROM r.email THEN 'email' END,
               CASE WHEN a.holder_name IS DISTINCT FROM r.holder_name THEN 'holder_name' END,
               CASE WHEN a.status IS DISTINCT FROM r.status THEN 'status' END,
               CASE WHEN a.tier IS DISTINCT FROM r.tier THEN 'tier' END) AS differing
    FROM accounts a FULL JOIN accounts_replica r USING (account_id)
)
SELECT account_id, change_type, CASE WHEN change_type = 'changed' THEN differing END AS changed_columns
FROM compared
WHERE change_type <> 'changed' OR differing <> ''
