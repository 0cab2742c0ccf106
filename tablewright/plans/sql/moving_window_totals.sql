SELECT posting_id, account_id, posted_at, count(*) OVER w AS week_count, sum(amount) OVER w AS week_total,
       max(amount) OVER w AS week_max
FROM (SELECT DISTINCT * FROM postings)
WHERE account_id IS NOT NULL AND posted_at IS NOT NULL
WINDOW w AS (
    PARTITION BY account_id ORDER BY posted_at
    RANGE BETWEEN INTERVAL 168 HOUR - INTERVAL 1 MICROSECOND PRECEDING AND CURRENT ROW
)
