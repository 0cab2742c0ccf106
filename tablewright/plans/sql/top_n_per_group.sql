SELECT account_id, row_number() OVER (PARTITION BY account_id ORDER BY abs(amount) DESC, posting_id) AS place,
       posting_id, posted_at, amount
FROM (SELECT DISTINCT * FROM postings)
WHERE account_id IS NOT NULL AND amount IS NOT NULL
QUALIFY place <= 3
