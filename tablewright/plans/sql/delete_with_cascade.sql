WITH RECURSIVE requested AS (
    SELECT account_id, account_id IN (SELECT unnest([owner_id, owned_id]) FROM ownership_stakes) AS refused
    FROM accounts WHERE status = 'closed'
), gone AS (
    SELECT account_id FROM requested WHERE NOT refused
), gone_centers(center_id) AS (
    SELECT center_id FROM cost_centers WHERE center_name = 'Other'
    UNION
    SELECT c.center_id FROM cost_centers c JOIN gone_centers g ON c.parent_id = g.center_id
), hit_postings AS (
    SELECT posting_id, coalesce(account_id IN (FROM gone), false) AS deleted,
           concat_ws(',', if(payee_id IN (FROM gone), 'payee_id', NULL),
                     if(center_id IN (FROM gone_centers), 'center_id', NULL)) AS cleared
    FROM postings
), affected(table_name, row_id, action, cleared_columns) AS (
    SELECT 'postings', posting_id, if(deleted, 'deleted', 'cleared'), if(deleted, NULL, cleared)
    FROM hit_postings WHERE deleted OR cleared <> ''
    UNION ALL SELECT 'accounts', account_id, if(refused, 'refused', 'deleted'), NULL FROM requested
    UNION ALL SELECT 'cost_centers', center_id, 'deleted', NULL FROM gone_centers
    UNION ALL SELECT 'account_holds', hold_id, 'deleted', NULL FROM account_holds WHERE account_id IN (FROM gone)
    UNION ALL SELECT 'account_changes', change_id, 'deleted', NULL FROM account_changes WHERE account_id IN (FROM gone)
)
SELECT table_name, row_id, action, count(*) AS row_count, cleared_columns FROM affected GROUP BY ALL
