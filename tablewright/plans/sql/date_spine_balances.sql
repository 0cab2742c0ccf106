WITH days AS (
    SELECT account_id, posted_at::DATE AS calendar_day, count(*) AS entries, sum(amount) AS total
    FROM (SELECT DISTINCT * FROM postings)
    WHERE account_id IS NOT NULL AND posted_at IS NOT NULL
    GROUP BY ALL
), spine AS (
    SELECT account_id,
           unnest(generate_series(min(calendar_day), max(calendar_day), INTERVAL 1 DAY))::DATE AS calendar_day
    FROM days
    GROUP BY account_id
)
SELECT account_id, calendar_day, coalesce(entries, 0) AS posting_count, coalesce(total, 0) AS day_total,
       sum(coalesce(total, 0)) OVER (PARTITION BY account_id ORDER BY calendar_day) AS balance
FROM spine LEFT JOIN days USING (account_id, calendar_day)
