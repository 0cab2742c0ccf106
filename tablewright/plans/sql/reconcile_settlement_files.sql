WITH ledger AS (
    SELECT ref_code, count(*) AS entries, sum(amount) AS total
    FROM (SELECT DISTINCT * FROM postings)
    WHERE channel = 'agency' AND ref_code <> '' AND amount IS NOT NULL
    GROUP BY ref_code
), files AS (
    SELECT field[1] AS ref_code, count(*) AS entries, sum(TRY_CAST(field[4] AS DECIMAL(12,2))) AS total
    FROM (SELECT string_split(replace(raw_line, '"', ''), ',') AS field FROM (SELECT DISTINCT * FROM import_lines))
    WHERE field[1] <> '' AND regexp_full_match(field[4], '-?[0-9]{1,10}(\.[0-9]{1,2})?')
    GROUP BY 1
)
SELECT ref_code, coalesce(ledger.entries, 0) AS ledger_count, coalesce(files.entries, 0) AS file_count,
       ledger.total AS ledger_total, files.total AS file_total,
       CASE WHEN files.entries IS NULL THEN 'only_ledger'
            WHEN ledger.entries IS NULL THEN 'only_file'
            WHEN ledger.entries = files.entries AND ledger.total = files.total THEN 'matched'
            ELSE 'differs' END AS outcome
FROM ledger FULL JOIN files USING (ref_code)
