WITH split AS (
    SELECT file_id, line_no, raw_line,
           regexp_full_match(raw_line || ',', '(?:(?:"(?:[^"]|"")*"|[^",]*),)+') AS well_quoted,
           [CASE WHEN starts_with(piece, '"') THEN replace(piece[2:-2], '""', '"') ELSE piece END
            FOR piece IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS field
    FROM (SELECT DISTINCT * FROM import_lines WHERE line_no <> 1)
), judged AS (
    SELECT *, CASE
        WHEN coalesce(raw_line, '') = '' THEN 'the line is empty'
        WHEN NOT well_quoted THEN 'a quote is open or misplaced'
        WHEN len(field) <> 5 THEN len(field) || ' fields, not 5'
        WHEN field[1] = '' THEN 'ref_code is missing'
        WHEN field[2] = '' THEN 'account_id is missing'
        WHEN NOT regexp_full_match(field[2], '[0-9]{1,18}') THEN 'account_id is not a valid bigint'
        WHEN field[3] = '' THEN 'value_date is missing'
        WHEN NOT regexp_full_match(field[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR field[3] < '0001'
             OR TRY_CAST(field[3] AS DATE) IS NULL THEN 'value_date is not a valid date'
        WHEN field[4] = '' THEN 'amount is missing'
        WHEN NOT regexp_full_match(field[4], '-?[0-9]{1,10}(\.[0-9]{1,2})?')
            THEN 'amount is not a valid decimal(12,2)'
    END AS reason
    FROM split
)
SELECT file_id, line_no, true AS accepted, field[1] AS ref_code, field[2]::BIGINT AS account_id,
       field[3]::DATE AS value_date, field[4]::DECIMAL(12,2) AS amount, nullif(field[5], '') AS note, reason
FROM judged WHERE reason IS NULL
UNION ALL
SELECT file_id, line_no, false, NULL, NULL, NULL, NULL, NULL, reason FROM judged WHERE reason IS NOT NULL
