SELECT account_id, holder_name, branch_id, status
FROM accounts a
WHERE EXISTS (SELECT 1 FROM postings p WHERE p.account_id = a.account_id AND p.disputed)
