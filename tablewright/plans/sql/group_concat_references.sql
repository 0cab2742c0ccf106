SELECT account_id, posted_at::DATE AS posting_day, count(ref_code) AS ref_count,
       string_agg(ref_code, ',' ORDER BY posted_at, posting_id) AS ref_list
FROM (SELECT DISTINCT * FROM postings)
WHERE account_id IS NOT NULL AND posted_at IS NOT NULL
GROUP BY ALL
