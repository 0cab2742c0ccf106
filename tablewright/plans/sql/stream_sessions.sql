WITH marked AS (
    SELECT *, posted_at > lag(posted_at) OVER (PARTITION BY account_id ORDER BY posted_at) + INTERVAL 30 MINUTE
              AS opens
    FROM (SELECT DISTINCT * FROM postings)
    WHERE account_id IS NOT NULL AND posted_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY account_id ORDER BY posted_at) AS session_no FROM marked
)
SELECT account_id, min(posted_at) AS first_at, max(posted_at) AS last_at,
       count(*) AS posting_count, sum(amount) AS total
FROM numbered
GROUP BY account_id, session_no
