WITH monthly AS (
    SELECT center_id, date_trunc('month', posted_at)::DATE AS month_start, sum(-amount) AS spending
    FROM (SELECT DISTINCT * FROM postings)
    WHERE amount < 0 AND posted_at IS NOT NULL
    GROUP BY ALL
)
SELECT m.center_id, m.month_start, m.spending, p.spending AS previous_spending,
       (m.spending - p.spending)::DOUBLE / p.spending::DOUBLE AS growth,
       m.spending::DOUBLE / (sum(m.spending) OVER (PARTITION BY m.month_start))::DOUBLE AS month_share,
       sum(m.spending) OVER (PARTITION BY m.center_id, year(m.month_start) ORDER BY m.month_start) AS year_to_date
FROM monthly m
LEFT JOIN monthly p ON p.center_id IS NOT DISTINCT FROM m.center_id AND p.month_start = m.month_start - INTERVAL 1 MONTH
