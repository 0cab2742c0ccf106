WITH days AS (
    SELECT DISTINCT account_id, posted_at::DATE AS posting_day, coalesce(credit_limit, 0) AS allowed,
           coalesce(sum(amount) OVER (PARTITION BY account_id ORDER BY posted_at::DATE), 0) AS balance
    FROM (SELECT DISTINCT * FROM postings) JOIN accounts USING (account_id)
    WHERE posted_at IS NOT NULL
)
SELECT o.account_id, min(o.posting_day) AS first_day, c.posting_day AS cleared_on, min(o.balance) AS lowest_balance
FROM (FROM days WHERE balance < -allowed) o
ASOF LEFT JOIN (FROM days WHERE balance >= -allowed) c ON c.account_id = o.account_id AND o.posting_day < c.posting_day
GROUP BY o.account_id, c.posting_day
