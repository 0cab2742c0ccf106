SELECT posted_at::DATE AS posting_day, account_id, count(*) AS posting_count, sum(amount) AS total,
       max(received_at) AS last_received_at
FROM (SELECT DISTINCT * FROM postings)
WHERE posted_at IS NOT NULL
GROUP BY ALL
