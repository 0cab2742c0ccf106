WITH days AS (
    SELECT account_id, posted_at::DATE AS calendar_day, count(*) AS entries,
           sum(amount) FILTER (amount > 0) AS credited, sum(-amount) FILTER (amount < 0) AS debited
    FROM (SELECT DISTINCT * FROM postings)
    GROUP BY ALL
), spine AS (
    SELECT account_id, unnest((
        SELECT generate_series(date_trunc('month', min(posted_at)), last_day(max(posted_at)), INTERVAL 1 DAY)
        FROM postings
    ))::DATE AS calendar_day
    FROM accounts
), balances AS (
    SELECT *, sum(coalesce(credited, 0) - coalesce(debited, 0)) OVER (PARTITION BY account_id ORDER BY calendar_day)
              AS balance
    FROM spine LEFT JOIN days USING (account_id, calendar_day)
), months AS (
    SELECT account_id, date_trunc('month', calendar_day)::DATE AS month_start,
           coalesce(sum(entries), 0)::BIGINT AS posting_count, coalesce(sum(credited), 0) AS credits,
           coalesce(sum(debited), 0) AS debits, arg_max(balance, calendar_day) AS closing,
           (sum(balance) * 100)::HUGEINT AS cents, count(*) AS day_count
    FROM balances
    GROUP BY ALL
)
SELECT account_id, month_start, closing - credits + debits AS opening, posting_count, credits, debits, closing,
       (sign(cents) * ((2 * abs(cents) + day_count) // (2 * day_count)))::DECIMAL(36,0) * 0.01 AS average_balance
FROM months
