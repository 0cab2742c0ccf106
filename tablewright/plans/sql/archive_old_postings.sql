SELECT CASE WHEN posted_at < TIMESTAMP '2024-01-01' THEN 'archive' ELSE 'live' END AS store,
       date_trunc('month', posted_at)::DATE AS posting_month, count(*) AS row_count, sum(amount) AS total,
       min(posting_id) AS min_posting_id, max(posting_id) AS max_posting_id
FROM postings
GROUP BY ALL
