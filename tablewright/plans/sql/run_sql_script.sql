SELECT date_trunc('month', posted_at)::DATE AS month_start, b.branch_id, b.branch_name,
       count(DISTINCT p.account_id) AS active_accounts, count(*) AS posting_count,
       coalesce(sum(amount) FILTER (amount > 0), 0) AS credits,
       coalesce(sum(-amount) FILTER (amount < 0), 0) AS debits
FROM (SELECT DISTINCT * FROM postings) p
LEFT JOIN accounts a ON a.account_id = p.account_id
LEFT JOIN branches b ON b.branch_id = a.branch_id
WHERE posted_at IS NOT NULL
GROUP BY ALL
