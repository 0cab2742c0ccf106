SELECT posting_id, account_id, posted_at, amount
FROM postings p
WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = p.account_id)
