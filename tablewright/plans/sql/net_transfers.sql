WITH pairs AS (
    SELECT date_trunc('month', posted_at)::DATE AS month_start,
           least(account_id, payee_id) AS lesser, greatest(account_id, payee_id) AS greater,
           count(*) AS transfer_count, sum(abs(amount)) AS gross, sum(if(account_id < payee_id, -amount, amount)) AS flow
    FROM (SELECT DISTINCT * FROM postings)
    WHERE kind = 'transfer' AND account_id <> payee_id AND posted_at IS NOT NULL AND amount IS NOT NULL
    GROUP BY ALL
)
SELECT month_start, if(flow >= 0, lesser, greater) AS payer_id, if(flow >= 0, greater, lesser) AS payee_id,
       transfer_count, gross, abs(flow) AS net
FROM pairs
