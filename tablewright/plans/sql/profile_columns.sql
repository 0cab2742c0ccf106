WITH figures AS (
    SELECT {
        row_count: count(*),
        null_count: count(*) - count(COLUMNS(*)),
        distinct_count: count(DISTINCT COLUMNS(*)),
        low: min(COLUMNS(*))::VARCHAR,
        high: max(COLUMNS(*))::VARCHAR
    }
    FROM postings
), listed AS (
    SELECT column_name, unnest(figure), column_name IN ('posted_at', 'received_at') AS is_time
    FROM (UNPIVOT figures ON COLUMNS(*) INTO NAME column_name VALUE figure)
)
SELECT column_name, row_count, null_count, distinct_count,
       if(is_time, strftime(TRY_CAST(low AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%f'), low) AS min_value,
       if(is_time, strftime(TRY_CAST(high AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%f'), high) AS max_value
FROM listed
