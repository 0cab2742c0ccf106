WITH steps AS (
    SELECT DISTINCT user_id, event_type, ts FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
)
SELECT s.user_id, list_count([s.ts, v.ts, c.ts, p.ts])::BIGINT AS steps_reached,
       s.ts AS signup_at, v.ts AS view_at, c.ts AS click_at, p.ts AS purchase_at
FROM (FROM steps WHERE event_type = 'signup') s
LEFT JOIN (FROM steps WHERE event_type = 'view') v
    ON v.user_id = s.user_id AND v.ts > s.ts AND v.ts <= s.ts + INTERVAL 24 HOUR
LEFT JOIN (FROM steps WHERE event_type = 'click') c
    ON c.user_id = s.user_id AND c.ts > v.ts AND c.ts <= s.ts + INTERVAL 24 HOUR
LEFT JOIN (FROM steps WHERE event_type = 'purchase') p
    ON p.user_id = s.user_id AND p.ts > c.ts AND p.ts <= s.ts + INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY s.user_id ORDER BY steps_reached DESC, s.ts, v.ts, c.ts, p.ts) = 1
