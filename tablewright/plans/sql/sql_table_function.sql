WITH months AS (
    SELECT *, unnest(range(date_trunc('month', starts_at), ends_at, INTERVAL 1 MONTH)) AS month_begins
    FROM account_holds
    WHERE ends_at > starts_at
)
SELECT hold_id, month_begins::DATE AS month_start, greatest(starts_at, month_begins) AS slice_start,
       least(ends_at, month_begins + INTERVAL 1 MONTH) AS slice_end,
       epoch_us(slice_end) - epoch_us(slice_start) AS slice_micros
FROM months
