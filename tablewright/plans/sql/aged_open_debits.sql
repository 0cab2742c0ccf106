WITH settled AS (
    SELECT account_id, DATE '2024-03-31' - posted_at::DATE AS age, -amount AS debit,
           sum(-amount) FILTER (amount < 0) OVER (PARTITION BY account_id ORDER BY posted_at, posting_id)
               - coalesce(sum(amount) FILTER (amount > 0) OVER (PARTITION BY account_id), 0) AS uncovered
    FROM (SELECT DISTINCT * FROM postings)
    WHERE account_id IS NOT NULL AND posted_at::DATE <= DATE '2024-03-31'
), unsettled AS (
    SELECT account_id, age, least(debit, uncovered) AS owed FROM settled WHERE debit > 0 AND uncovered > 0
)
SELECT account_id, sum(owed) AS open_total,
       coalesce(sum(owed) FILTER (age <= 30), 0) AS days_0_30,
       coalesce(sum(owed) FILTER (age BETWEEN 31 AND 60), 0) AS days_31_60,
       coalesce(sum(owed) FILTER (age BETWEEN 61 AND 90), 0) AS days_61_90,
       coalesce(sum(owed) FILTER (age > 90), 0) AS days_over_90
FROM unsettled
GROUP BY account_id
