SELECT posting_id, account_id, posted_at, kind, ref_code, amount,
       lag(posting_id) OVER w AS earlier_id, lag(posted_at) OVER w AS earlier_at
FROM (SELECT DISTINCT * FROM postings)
WHERE account_id IS NOT NULL AND posted_at IS NOT NULL AND ref_code <> ''
WINDOW w AS (PARTITION BY account_id, kind, ref_code, amount ORDER BY posted_at, posting_id)
QUALIFY posted_at <= earlier_at + INTERVAL 24 HOUR
