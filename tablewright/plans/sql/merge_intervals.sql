WITH holds AS (
    SELECT hold_id, account_id, starts_at, coalesce(ends_at, 'infinity') AS until
    FROM account_holds
    WHERE until > starts_at
), marked AS (
    SELECT *, starts_at > max(until) OVER (
        PARTITION BY account_id ORDER BY starts_at, hold_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS opens
    FROM holds
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY account_id ORDER BY starts_at) AS period_no FROM marked
)
SELECT account_id, min(starts_at) AS period_start, nullif(max(until), 'infinity') AS period_end,
       count(*) AS hold_count
FROM numbered
GROUP BY account_id, period_no
