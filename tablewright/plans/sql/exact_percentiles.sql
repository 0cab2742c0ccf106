WITH amounts AS (
    SELECT kind, amount, count(*) OVER (PARTITION BY kind, amount) AS times
    FROM (SELECT DISTINCT * FROM postings)
    WHERE amount IS NOT NULL
), sorted AS (
    SELECT kind, count(*) AS n, list(amount ORDER BY amount) AS v,
           first(amount ORDER BY times DESC, amount) AS most_common
    FROM amounts
    GROUP BY kind
), interpolated AS (
    SELECT *, [((v[h // 100 + 1] * (100 - h % 100) + v[(h + 99) // 100 + 1] * (h % 100)) * 0.01)::DECIMAL(14,4)
               FOR h IN [25 * (n - 1), 50 * (n - 1), 75 * (n - 1), 99 * (n - 1)]] AS p
    FROM sorted
)
SELECT kind, n AS value_count, p[1] AS p25, p[2] AS p50, p[3] AS p75, p[4] AS p99, most_common FROM interpolated
