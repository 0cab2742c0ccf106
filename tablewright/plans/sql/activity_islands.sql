WITH days AS (
    SELECT DISTINCT account_id, posted_at::DATE AS active_day
    FROM postings
    WHERE account_id IS NOT NULL AND posted_at IS NOT NULL
), runs AS (
    SELECT account_id, min(active_day) AS first_day, max(active_day) AS last_day, count(*) AS day_count
    FROM (SELECT *, active_day - row_number() OVER (PARTITION BY account_id ORDER BY active_day)::INT AS run FROM days)
    GROUP BY account_id, run
)
SELECT *, first_day - lag(last_day) OVER (PARTITION BY account_id ORDER BY first_day) - 1 AS idle_days_before
FROM runs
