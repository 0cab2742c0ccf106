WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY posted_at NULLS LAST, posting_id) AS row_no
    FROM (SELECT DISTINCT posting_id, posted_at FROM postings)
)
SELECT (row_no - 1) // 100 + 1 AS page_no, count(*) AS row_count,
       first(posted_at ORDER BY row_no) AS first_posted_at, first(posting_id ORDER BY row_no) AS first_posting_id,
       last(posted_at ORDER BY row_no) AS last_posted_at, last(posting_id ORDER BY row_no) AS last_posting_id
FROM numbered
GROUP BY 1
