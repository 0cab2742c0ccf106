SELECT DISTINCT posting_id, account_id, posted_at, kind, amount
FROM postings
WHERE posted_at IS NULL OR posted_at > TIMESTAMP '2024-01-01' OR (posted_at = TIMESTAMP '2024-01-01' AND posting_id > 0)
ORDER BY posted_at NULLS LAST, posting_id
LIMIT 100
