-- The transaction fact without its surrogate keys.
-- uses: silver_cbs_transactions, account_versions, silver_cbs_branches
SELECT t.* EXCLUDE (account_id, branch_id), a.account_id AS keyed_account_id, a._created_at AS account_version_at,
    b.branch_id AS keyed_branch_id
FROM silver_cbs_transactions t
ASOF LEFT JOIN account_versions a ON a.account_id = t.account_id AND t._created_at >= a._created_at
LEFT JOIN silver_cbs_branches b ON b.branch_id = t.branch_id AND b._created_at <= t._created_at
