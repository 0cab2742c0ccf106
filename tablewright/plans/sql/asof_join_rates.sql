WITH quotes AS (
    SELECT * FROM fx_rates
    WHERE rate IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY currency, quoted_at ORDER BY quote_id DESC) = 1
)
SELECT p.posting_id, p.currency, p.amount, q.quote_id, q.rate,
       round(p.amount::DECIMAL(24,2) * q.rate, 2)::DECIMAL(20,2) AS foreign_amount
FROM (SELECT DISTINCT * FROM postings) p
ASOF LEFT JOIN quotes q ON p.currency = q.currency AND p.posted_at >= q.quoted_at
