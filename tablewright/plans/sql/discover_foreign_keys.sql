WITH children(child_column, child) AS (
    SELECT 'postings.account_id', list(account_id) FROM postings
    UNION ALL SELECT 'postings.payee_id', list(payee_id) FROM postings
    UNION ALL SELECT 'postings.center_id', list(center_id) FROM postings
    UNION ALL SELECT 'account_holds.account_id', list(account_id) FROM account_holds
    UNION ALL SELECT 'accounts.branch_id', list(branch_id) FROM accounts
    UNION ALL SELECT 'cost_centers.parent_id', list(parent_id) FROM cost_centers
), parents(parent_column, parent) AS (
    SELECT 'accounts.account_id', list(account_id) FROM accounts
    UNION ALL SELECT 'cost_centers.center_id', list(center_id) FROM cost_centers
    UNION ALL SELECT 'branches.branch_id', list(branch_id) FROM branches
)
SELECT child_column, parent_column,
       coalesce(len(list_distinct(child)), 0) AS child_values,
       coalesce(len(list_distinct(parent)), 0) AS parent_values,
       child_values + parent_values - coalesce(len(list_distinct(list_concat(child, parent))), 0) AS shared_values,
       shared_values / nullif(child_values, 0) AS containment,
       shared_values / nullif(parent_values, 0) AS coverage
FROM children JOIN parents ON child_column <> parent_column
