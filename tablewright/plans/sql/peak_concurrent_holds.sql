WITH holds AS (
    SELECT reason, starts_at, coalesce(ends_at, 'infinity') AS until FROM account_holds WHERE until > starts_at
), instants AS (
    SELECT reason, starts_at AS instant FROM holds
    UNION
    SELECT reason, starts_at::DATE FROM holds
), levels AS (
    SELECT i.reason, instant, count(starts_at) AS in_force, count(*) FILTER (starts_at = instant) AS starting
    FROM instants i
    LEFT JOIN holds h ON h.reason IS NOT DISTINCT FROM i.reason AND starts_at <= instant AND instant < until
    GROUP BY ALL
)
SELECT reason, instant::DATE AS calendar_day, sum(starting)::BIGINT AS started, max(in_force) AS peak_holds,
       first(instant ORDER BY in_force DESC, instant) AS peak_at
FROM levels
GROUP BY ALL
