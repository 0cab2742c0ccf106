SELECT account_id,
       count(*) FILTER (kind = 'deposit') AS deposit_count, sum(amount) FILTER (kind = 'deposit') AS deposit_total,
       count(*) FILTER (kind = 'payment') AS payment_count, sum(amount) FILTER (kind = 'payment') AS payment_total,
       count(*) FILTER (kind = 'transfer') AS transfer_count,
       sum(amount) FILTER (kind = 'transfer') AS transfer_total,
       count(*) FILTER (kind = 'refund') AS refund_count, sum(amount) FILTER (kind = 'refund') AS refund_total
FROM (SELECT DISTINCT * FROM postings)
GROUP BY account_id
