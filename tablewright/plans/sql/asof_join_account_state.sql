WITH changes AS (
    SELECT * FROM account_changes
    QUALIFY row_number() OVER (PARTITION BY account_id, changed_at ORDER BY change_id DESC) = 1
)
SELECT p.posting_id, p.account_id, p.posted_at, c.change_id,
       CASE WHEN p.account_id IS NOT NULL AND p.posted_at IS NOT NULL
            THEN coalesce(c.op <> 'D', a.account_id IS NOT NULL) END AS account_exists,
       CASE WHEN account_exists THEN if(c.change_id IS NULL, a.tier, c.tier) END AS tier,
       CASE WHEN account_exists THEN if(c.change_id IS NULL, a.status, c.status) END AS status
FROM (SELECT DISTINCT * FROM postings) p
ASOF LEFT JOIN changes c ON p.account_id = c.account_id AND p.posted_at >= c.changed_at
LEFT JOIN accounts a ON a.account_id = p.account_id
