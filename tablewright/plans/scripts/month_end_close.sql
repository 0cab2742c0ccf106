-- Month-end close: turnover per account and per branch, and the postings that need a second look.
-- Parameters: first_day and last_day (both included), large_amount.

DECLARE OR REPLACE VARIABLE close_from DATE;
DECLARE OR REPLACE VARIABLE close_until DATE;
SET VARIABLE close_from = :first_day, close_until = :last_day;

-- The feed delivers some postings twice; rows with the same id are copies.
CREATE OR REPLACE TEMPORARY VIEW closing_postings AS
SELECT DISTINCT posting_id, account_id, posted_at, amount
FROM postings
WHERE CAST(posted_at AS DATE) BETWEEN close_from AND close_until;

-- result: large_postings
SELECT * FROM closing_postings WHERE abs(amount) >= :large_amount;

-- result: account_months
SELECT account_id,
       trunc(CAST(posted_at AS DATE), 'month') AS month_start,
       count(*) AS posting_count,
       sum(CAST(greatest(amount, 0) AS DECIMAL(28,2))) AS credits,
       sum(CAST(greatest(-amount, 0) AS DECIMAL(28,2))) AS debits
FROM closing_postings
GROUP BY ALL;

-- Postings whose account or branch is unknown count under a null branch.
-- result: branch_months
WITH booked AS (
    SELECT month_start, branch_id, count(m.account_id) AS active_accounts,
           sum(posting_count) AS posting_count, sum(credits) AS credits, sum(debits) AS debits
    FROM account_months m LEFT JOIN accounts a ON a.account_id = m.account_id
    GROUP BY ALL
)
SELECT month_start, b.branch_id, b.branch_name, sum(active_accounts) AS active_accounts,
       sum(posting_count) AS posting_count, sum(credits) AS credits, sum(debits) AS debits
FROM booked LEFT JOIN branches b ON b.branch_id = booked.branch_id
GROUP BY ALL;

SELECT assert_true(
    (SELECT sum(credits - debits) FROM branch_months) <=> (SELECT sum(credits - debits) FROM account_months),
    'the branches do not add up to the accounts'
);
