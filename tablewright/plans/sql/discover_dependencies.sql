WITH names AS (
    SELECT unnest(['posting_id', 'account_id', 'center_id', 'ref_code', 'kind', 'channel', 'currency']) AS name
), cells AS (
    SELECT *
    FROM (
        SELECT row_number() OVER () AS row_no,
               COLUMNS(['posting_id', 'account_id', 'center_id', 'ref_code', 'kind', 'channel', 'currency'])::VARCHAR
        FROM postings
    )
    UNPIVOT INCLUDE NULLS (cell FOR name IN (posting_id, account_id, center_id, ref_code, kind, channel, currency))
), combinations AS (
    SELECT a.name AS determinant, b.name AS dependent, a.cell, count(*) AS times
    FROM cells a JOIN cells b USING (row_no)
    GROUP BY a.name, b.name, a.cell, b.cell
), value_groups AS (
    SELECT determinant, dependent, count(*) AS variants, sum(times) - max(times) AS excess
    FROM combinations
    GROUP BY determinant, dependent, cell
)
SELECT a.name AS determinant, b.name AS dependent, count(variants) AS group_count,
       count(*) FILTER (variants > 1) AS conflicting_groups, coalesce(sum(excess), 0)::BIGINT AS rows_to_remove,
       conflicting_groups = 0 AS is_dependency
FROM names a JOIN names b ON a.name <> b.name
LEFT JOIN value_groups g ON g.determinant = a.name AND g.dependent = b.name
GROUP BY a.name, b.name
