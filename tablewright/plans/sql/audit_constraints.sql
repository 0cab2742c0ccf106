SELECT 'posting_unique' AS rule_name, 'postings' AS table_name, count(*) AS checked_rows,
       count(*) FILTER (copies > 1) AS failed_rows
FROM (SELECT count(*) OVER (PARTITION BY posting_id) AS copies FROM postings)
UNION ALL
SELECT 'account_filled', 'postings', count(*), count(*) FILTER (account_id IS NULL) FROM postings
UNION ALL
SELECT 'account_known', 'postings', count(*), count(p.account_id) FILTER (a.account_id IS NULL)
FROM postings p LEFT JOIN accounts a ON a.account_id = p.account_id
UNION ALL
SELECT 'center_known', 'postings', count(*), count(p.center_id) FILTER (c.center_id IS NULL)
FROM postings p LEFT JOIN cost_centers c ON c.center_id = p.center_id
UNION ALL
SELECT 'time_order', 'postings', count(*), count(*) FILTER (posted_at > received_at) FROM postings
UNION ALL
SELECT 'currency_format', 'postings', count(*), count(*) FILTER (NOT regexp_full_match(currency, '[A-Z]{3}'))
FROM postings
UNION ALL
SELECT 'branch_known', 'accounts', count(*), count(a.branch_id) FILTER (b.branch_id IS NULL)
FROM accounts a LEFT JOIN branches b ON b.branch_id = a.branch_id
UNION ALL
SELECT 'parent_known', 'cost_centers', count(*), count(c.parent_id) FILTER (p.center_id IS NULL)
FROM cost_centers c LEFT JOIN cost_centers p ON p.center_id = c.parent_id
UNION ALL
SELECT 'period_valid', 'account_holds', count(*), count(*) FILTER (ends_at <= starts_at) FROM account_holds
