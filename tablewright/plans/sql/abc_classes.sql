WITH ranked AS (
    SELECT account_id, sum(-amount) AS spending, row_number() OVER w AS place,
           sum(spending) OVER w AS cumulative_spending, sum(spending) OVER () AS overall
    FROM (SELECT DISTINCT * FROM postings)
    WHERE amount < 0 AND account_id IS NOT NULL
    GROUP BY account_id
    WINDOW w AS (ORDER BY spending DESC, account_id)
)
SELECT * EXCLUDE (overall), cumulative_spending::DOUBLE / overall::DOUBLE AS cumulative_share,
       CASE WHEN (cumulative_spending - spending) * 100 < overall * 80 THEN 'A'
            WHEN (cumulative_spending - spending) * 100 < overall * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
