WITH stretches AS (
    SELECT account_id, posting_id, amount > 0 AS is_credit,
           sum(abs(amount)) OVER (PARTITION BY account_id, amount > 0 ORDER BY posted_at, posting_id) AS hi,
           hi - abs(amount) AS lo,
           sum(abs(amount)) OVER (PARTITION BY account_id)
               - sum(abs(amount)) OVER (PARTITION BY account_id, amount > 0) AS other_total
    FROM (SELECT DISTINCT * FROM postings)
    WHERE account_id IS NOT NULL AND posted_at IS NOT NULL AND amount <> 0
)
SELECT c.account_id, c.posting_id AS credit_id, d.posting_id AS debit_id,
       (least(c.hi, d.hi) - greatest(c.lo, d.lo))::DECIMAL(12,2) AS allocated
FROM stretches c JOIN stretches d ON c.account_id = d.account_id AND c.lo < d.hi AND d.lo < c.hi
WHERE c.is_credit AND NOT d.is_credit
UNION ALL
SELECT account_id, if(is_credit, posting_id, NULL), if(is_credit, NULL, posting_id),
       (hi - greatest(lo, other_total))::DECIMAL(12,2)
FROM stretches
WHERE hi > other_total
