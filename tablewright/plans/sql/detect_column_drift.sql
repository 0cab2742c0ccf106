WITH cells AS (
    SELECT date_trunc('month', received_at)::DATE AS seen_in,
           unnest(['amount', 'center_id', 'kind', 'channel', 'currency']) AS column_name,
           unnest([amount::VARCHAR, center_id::VARCHAR, kind, channel, currency]) AS cell
    FROM (SELECT DISTINCT * FROM postings)
), counts AS (
    SELECT month_start, column_name, cell,
           count_if(seen_in = month_start) AS own, count_if(seen_in < month_start) AS earlier
    FROM cells JOIN (SELECT DISTINCT seen_in AS month_start FROM cells) ON seen_in <= month_start
    GROUP BY ALL
), gaps AS (
    SELECT *,
           abs(own / nullif(sum(own) OVER whole, 0) - earlier / nullif(sum(earlier) OVER whole, 0)) AS gap,
           abs(sum(own) OVER upward / nullif(sum(own) OVER whole, 0)
               - sum(earlier) OVER upward / nullif(sum(earlier) OVER whole, 0)) AS gap_below
    FROM counts
    WINDOW whole AS (PARTITION BY month_start, column_name, cell IS NULL),
           upward AS (PARTITION BY month_start, column_name, cell IS NULL ORDER BY try_cast(cell AS DECIMAL(12, 2)))
)
SELECT month_start, column_name,
       sum(if(cell IS NULL, own, 0)) / sum(own) AS null_share,
       sum(if(cell IS NULL, earlier, 0)) / sum(earlier) AS baseline_null_share,
       count(cell) FILTER (earlier = 0) AS new_values,
       if(column_name = 'amount', max(gap_below) FILTER (cell IS NOT NULL), sum(gap) FILTER (cell IS NOT NULL) / 2)
           AS distance
FROM gaps GROUP BY month_start, column_name HAVING sum(earlier) > 0
