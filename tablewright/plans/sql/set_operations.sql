WITH a AS (SELECT account_id, channel FROM postings WHERE year(posted_at) = 2023),
     b AS (SELECT account_id, channel FROM postings WHERE year(posted_at) = 2024)
SELECT operation, account_id, channel, count(*) AS copies
FROM (
    SELECT 'union_all' AS operation, * FROM (FROM a UNION ALL FROM b)
    UNION ALL SELECT 'intersect_all', * FROM (FROM a INTERSECT ALL FROM b)
    UNION ALL SELECT 'except_all', * FROM (FROM a EXCEPT ALL FROM b)
    UNION ALL SELECT 'union', * FROM (FROM a UNION FROM b)
    UNION ALL SELECT 'intersect', * FROM (FROM a INTERSECT FROM b)
    UNION ALL SELECT 'except', * FROM (FROM a EXCEPT FROM b)
)
GROUP BY ALL
