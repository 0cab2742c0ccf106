WITH neighbours AS (
    SELECT posting_id, lead(posting_id) OVER (ORDER BY posting_id) AS next_id
    FROM (SELECT DISTINCT posting_id FROM postings)
)
SELECT posting_id + 1 AS gap_start, next_id - 1 AS gap_end, next_id - posting_id - 1 AS missing_count
FROM neighbours
WHERE next_id - 1 > posting_id
