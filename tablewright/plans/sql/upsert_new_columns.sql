SELECT account_id, a.status, a.tier, a.holder_name, a.email, a.branch_id, a.credit_limit, r.copied_at,
       a.phone, a.opened_on, a.address, a.products
FROM accounts a LEFT JOIN accounts_replica r USING (account_id)
UNION ALL BY NAME
SELECT * FROM accounts_replica ANTI JOIN accounts USING (account_id)
