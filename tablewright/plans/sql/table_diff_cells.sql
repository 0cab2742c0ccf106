WITH cells AS (
    SELECT account_id,
           unnest(['branch_id', 'credit_limit', 'email', 'holder_name', 'status', 'tier']) AS column_name,
           unnest([r.branch_id::VARCHAR, r.credit_limit::VARCHAR, r.email, r.holder_name, r.status, r.tier])
               AS old_value,
           unnest([a.branch_id::VARCHAR, a.credit_limit::VARCHAR, a.email, a.holder_name, a.status, a.tier])
               AS new_value
    FROM accounts a JOIN accounts_replica r USING (account_id)
)
SELECT *, coalesce(
    translate(trim(old_value, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    = translate(trim(new_value, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), false) AS cosmetic
FROM cells
WHERE old_value IS DISTINCT FROM new_value
