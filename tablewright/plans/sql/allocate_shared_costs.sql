WITH spending AS (
    SELECT date_trunc('month', posted_at)::DATE AS month_start, c.center_id, (sum(-amount) * 100)::HUGEINT AS cents
    FROM (SELECT DISTINCT * FROM postings WHERE amount < 0 AND posted_at IS NOT NULL) p
    LEFT JOIN cost_centers c ON c.center_id = p.center_id
    GROUP BY ALL
), months AS (
    SELECT month_start, sum(if(center_id IS NULL, cents, 0)) AS pool, sum(if(center_id IS NULL, 0, cents)) AS total
    FROM spending GROUP BY ALL
), parts AS (
    SELECT *, cents * pool // total AS rounded_down,
           row_number() OVER (PARTITION BY month_start ORDER BY cents * pool % total DESC, center_id) AS place
    FROM spending JOIN months USING (month_start) WHERE center_id IS NOT NULL
), in_cents AS (
    SELECT month_start, center_id, cents,
           rounded_down + if(place <= pool - sum(rounded_down) OVER (PARTITION BY month_start), 1, 0) AS given
    FROM parts
    UNION ALL SELECT month_start, NULL, 0, pool FROM months WHERE total = 0
)
SELECT month_start, center_id, (cents::DECIMAL(30, 0) * 0.01)::DECIMAL(38, 2) AS own_spending,
       (given::DECIMAL(30, 0) * 0.01)::DECIMAL(38, 2) AS allocated
FROM in_cents
