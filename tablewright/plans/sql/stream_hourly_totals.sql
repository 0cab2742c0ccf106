SELECT date_trunc('hour', ts) AS window_start, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end, event_type,
       count(*) AS event_count, sum(TRY_CAST(value::VARCHAR AS DECIMAL(12,2))) AS total_value
FROM events
WHERE ts IS NOT NULL
GROUP BY ALL
