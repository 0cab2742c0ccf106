WITH located AS (
    SELECT posting_id, timezone(z.name, timezone('UTC', posted_at)) AS local_time, local_time::DATE AS local_day
    FROM (SELECT DISTINCT * FROM postings) p
    LEFT JOIN accounts a ON a.account_id = p.account_id
    LEFT JOIN branches b ON b.branch_id = a.branch_id
    LEFT JOIN (
        -- ICU also lists three-letter abbreviations and SystemV names that IANA doesn't have.
        SELECT name FROM pg_timezone_names()
        WHERE (length(name) <> 3 AND name NOT LIKE 'SystemV/%')
           OR name IN ('CET', 'EET', 'EST', 'GMT', 'HST', 'MET', 'MST', 'PRC', 'ROC', 'ROK', 'UCT', 'UTC', 'WET')
    ) z ON z.name = b.time_zone
)
SELECT posting_id, local_time, date_trunc('week', local_day)::DATE AS week_start, week(local_day) AS iso_week,
       last_day(local_day) AS month_end,
       local_day + CASE isodow(local_day) WHEN 5 THEN 3 WHEN 6 THEN 2 ELSE 1 END AS next_workday
FROM located
