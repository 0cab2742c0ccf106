SELECT posting_id, account_id, row_number() OVER w AS entry_no, amount,
       coalesce(sum(amount) OVER w, 0) AS running_total, lag(amount) OVER w AS previous_amount
FROM (SELECT DISTINCT * FROM postings)
WHERE account_id IS NOT NULL AND posted_at IS NOT NULL
WINDOW w AS (PARTITION BY account_id ORDER BY posted_at, posting_id)
