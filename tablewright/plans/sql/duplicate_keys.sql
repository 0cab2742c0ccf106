SELECT account_id, ref_code, kind, count(*) AS row_count, count(DISTINCT postings) AS distinct_rows,
       min(posting_id) AS min_posting_id, max(posting_id) AS max_posting_id
FROM postings
GROUP BY ALL
HAVING count(*) > 1
