WITH joins(left_column, right_column) AS (
    VALUES ('postings.account_id', 'accounts.account_id'), ('postings.account_id', 'account_holds.account_id'),
           ('postings.account_id', 'account_changes.account_id'), ('postings.payee_id', 'postings.account_id'),
           ('postings.center_id', 'cost_centers.center_id')
), cells(column_name, id) AS (
    SELECT 'postings.account_id', account_id FROM postings
    UNION ALL SELECT 'postings.payee_id', payee_id FROM postings
    UNION ALL SELECT 'postings.center_id', center_id FROM postings
    UNION ALL SELECT 'accounts.account_id', account_id FROM accounts
    UNION ALL SELECT 'account_holds.account_id', account_id FROM account_holds
    UNION ALL SELECT 'account_changes.account_id', account_id FROM account_changes
    UNION ALL SELECT 'cost_centers.center_id', center_id FROM cost_centers
), counts AS MATERIALIZED (
    SELECT column_name, id, count(*) AS n FROM cells GROUP BY ALL
), matched AS (
    SELECT l.column_name AS left_column, r.column_name AS right_column, id, l.n AS left_rows, r.n AS right_rows
    FROM counts l JOIN counts r USING (id)
)
SELECT left_column, right_column, coalesce(sum(left_rows * right_rows), 0)::DECIMAL(38, 0) AS joined_rows,
       ((SELECT count(*) FROM cells WHERE column_name = left_column) - coalesce(sum(left_rows), 0))::BIGINT
           AS left_unmatched,
       ((SELECT count(*) FROM cells WHERE column_name = right_column) - coalesce(sum(right_rows), 0))::BIGINT
           AS right_unmatched,
       first(id ORDER BY left_rows * right_rows DESC, id) AS heaviest_key,
       coalesce(max(left_rows * right_rows), 0)::DECIMAL(38, 0) AS heaviest_rows
FROM joins LEFT JOIN matched USING (left_column, right_column)
GROUP BY left_column, right_column
