WITH moments AS (
    SELECT account_id, changed_at, op <> 'D' AS present, branch_id, tier, status
    FROM account_changes
    QUALIFY row_number() OVER (PARTITION BY account_id, changed_at ORDER BY change_id DESC) = 1
    UNION ALL
    SELECT account_id, NULL, true, branch_id, tier, status FROM accounts
), turns AS (
    SELECT * FROM moments
    WINDOW w AS (PARTITION BY account_id ORDER BY changed_at NULLS FIRST)
    QUALIFY present IS DISTINCT FROM lag(present) OVER w OR branch_id IS DISTINCT FROM lag(branch_id) OVER w
         OR tier IS DISTINCT FROM lag(tier) OVER w OR status IS DISTINCT FROM lag(status) OVER w
), periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY account_id ORDER BY changed_at NULLS FIRST) AS valid_to
    FROM turns
)
SELECT account_id, row_number() OVER (PARTITION BY account_id ORDER BY changed_at NULLS FIRST) AS version_no,
       branch_id, tier, status, changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM periods
WHERE present
