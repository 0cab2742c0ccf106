WITH activity AS (
    SELECT *, min(active_week) OVER (PARTITION BY account_id) AS cohort_week
    FROM (
        SELECT DISTINCT account_id, date_trunc('week', posted_at)::DATE AS active_week
        FROM postings
        WHERE account_id IS NOT NULL AND posted_at IS NOT NULL
    )
), grid AS (
    SELECT cohort_week, count(DISTINCT account_id) AS cohort_size,
           unnest(generate_series(0, ((SELECT max(active_week) FROM activity) - cohort_week) // 7)) AS week_offset
    FROM activity
    GROUP BY cohort_week
)
SELECT g.cohort_week, week_offset, cohort_size, count(account_id) AS active_accounts,
       count(account_id) / cohort_size AS retention
FROM grid g
LEFT JOIN activity a ON a.cohort_week = g.cohort_week AND a.active_week - a.cohort_week = 7 * week_offset
GROUP BY g.cohort_week, week_offset, cohort_size
