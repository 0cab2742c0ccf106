WITH sized AS (
    SELECT posting_id, account_id, kind, amount, abs(amount)::DECIMAL(14, 4) AS size
    FROM (SELECT DISTINCT * FROM postings) WHERE kind IS NOT NULL AND amount IS NOT NULL
), fences AS (
    SELECT kind, quantile_cont(size, 0.5) AS usual_size,
           (4 * quantile_cont(size, 0.75) - 3 * quantile_cont(size, 0.25))::DECIMAL(18, 4) AS size_limit
    FROM sized GROUP BY kind
)
SELECT posting_id, account_id, kind, amount, usual_size, size_limit
FROM sized JOIN fences USING (kind) WHERE size > size_limit
