SELECT r.posting_id AS refund_id, p.posting_id AS payment_id, r.account_id,
       r.amount AS refund_amount, p.amount AS payment_amount
FROM (SELECT DISTINCT * FROM postings WHERE kind = 'refund') r
LEFT JOIN (SELECT DISTINCT * FROM postings WHERE kind = 'payment' AND ref_code <> '') p
       ON p.account_id = r.account_id AND p.ref_code = r.ref_code
      AND r.posted_at BETWEEN p.posted_at AND p.posted_at + INTERVAL 168 HOUR
