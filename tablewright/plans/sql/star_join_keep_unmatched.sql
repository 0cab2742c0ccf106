SELECT p.posting_id, p.account_id, p.amount, a.holder_name, a.tier, b.branch_name, b.area, c.center_name,
       b.branch_id IS NOT NULL AND c.center_id IS NOT NULL AS fully_matched
FROM postings p
LEFT JOIN accounts a ON a.account_id = p.account_id
LEFT JOIN branches b ON b.branch_id = a.branch_id
LEFT JOIN cost_centers c ON c.center_id = p.center_id
