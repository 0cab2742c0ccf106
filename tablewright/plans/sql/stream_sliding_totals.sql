WITH windowed AS (
    SELECT channel, amount,
           time_bucket(INTERVAL 15 MINUTE, posted_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM (SELECT DISTINCT * FROM postings)
    WHERE received_at BETWEEN posted_at AND posted_at + INTERVAL 2 HOUR
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, channel,
       count(*) AS posting_count, sum(amount) AS total
FROM windowed
GROUP BY ALL
