SELECT user_id, event_type, event_id, ts, value, props,
       count(*) OVER (PARTITION BY user_id, event_type) - 1 AS dropped_rows
FROM events
QUALIFY row_number() OVER (
    PARTITION BY user_id, event_type
    ORDER BY ts DESC NULLS LAST, event_id DESC, value DESC NULLS LAST, props DESC NULLS LAST
) = 1
