SELECT grouping(b.area, b.district, b.branch_id) AS level_id, b.area, b.district, b.branch_id,
       count(*) AS posting_count, sum(amount) AS total
FROM (SELECT DISTINCT * FROM postings) p
LEFT JOIN accounts a ON a.account_id = p.account_id
LEFT JOIN branches b ON b.branch_id = a.branch_id
GROUP BY ROLLUP (b.area, b.district, b.branch_id)
