WITH cells AS (
    SELECT 'postings' AS table_name, column_name, cell
    FROM (FROM postings UNION ALL BY NAME SELECT NULL AS kind)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (kind, channel, currency, ref_code, tag_list, attrs, memo))
    UNION ALL
    SELECT 'accounts', column_name, cell
    FROM (FROM accounts UNION ALL BY NAME SELECT NULL AS tier)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (holder_name, email, phone, tier, status))
    UNION ALL
    SELECT 'account_changes', column_name, cell
    FROM (FROM account_changes UNION ALL BY NAME SELECT NULL AS op)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (op, holder_name, tier, status))
    UNION ALL
    SELECT 'account_holds', 'reason', reason FROM (SELECT reason FROM account_holds UNION ALL SELECT NULL)
    UNION ALL
    SELECT 'cost_centers', 'center_name', center_name FROM (SELECT center_name FROM cost_centers UNION ALL SELECT NULL)
    UNION ALL
    SELECT 'import_lines', column_name, cell
    FROM (FROM import_lines UNION ALL BY NAME SELECT NULL AS raw_line)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (file_name, raw_line))
), hits AS (
    SELECT *, CASE WHEN contains(translate(cell, 'ESCROW', 'escrow'), 'escrow') THEN cell END AS hit FROM cells
)
SELECT table_name, column_name, count(hit) AS hit_rows, count(DISTINCT hit) AS distinct_hits, min(hit) AS first_hit
FROM hits
GROUP BY ALL
