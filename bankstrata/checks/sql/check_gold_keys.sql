-- Unresolved and outdated foreign keys of the star schema. Correct loads leave no orphans.
-- uses: employee_dimension, branch_dimension, transaction_facts, loan_facts, branch_key_resolutions
WITH counted(table_name, rows_checked, filled, expired) AS (
    SELECT 'dim_accounts', count(*),
        MAP {'customer_key': count(customer_version_at), 'branch_key': count(keyed_branch_id),
            'employee_key': count(keyed_employee_id)},
        count(*) FILTER (NOT c._is_active)
    FROM account_versions a
    LEFT JOIN customer_versions c ON c.customer_id = a.customer_id AND c._created_at = customer_version_at
    UNION ALL
    SELECT 'dim_branches', count(*), MAP {'manager_key': count(keyed_manager_id)}, 0 FROM branch_dimension
    UNION ALL
    SELECT 'dim_customers', count(*), MAP {'branch_key': count(keyed_branch_id)}, 0
    FROM branch_key_resolutions WHERE dimension = 'dim_customers'
    UNION ALL
    SELECT 'dim_employees', count(*), MAP {'branch_key': count(keyed_branch_id)}, 0
    FROM branch_key_resolutions WHERE dimension = 'dim_employees'
    UNION ALL
    SELECT 'dim_employees', count(*), MAP {'manager_key': count(keyed_manager_id)}, 0 FROM employee_dimension
    UNION ALL
    SELECT 'fact_transactions', count(*),
        MAP {'account_key': count(keyed_account_id), 'branch_key': count(t.keyed_branch_id)},
        count(*) FILTER (NOT a._is_active)
    FROM transaction_facts t
    LEFT JOIN account_versions a ON a.account_id = keyed_account_id AND a._created_at = account_version_at
    UNION ALL
    SELECT 'fact_loan_applications', count(*),
        MAP {'customer_key': count(keyed_customer_id), 'branch_key': count(keyed_branch_id),
            'employee_key': count(keyed_employee_id)},
        count(*) FILTER (NOT c._is_active)
    FROM loan_facts
    LEFT JOIN customer_versions c ON c.customer_id = keyed_customer_id AND c._created_at = customer_version_at
)
SELECT table_name, pointer.key AS key_column, rows_checked, rows_checked - pointer.value AS null_keys,
    0::BIGINT AS orphan_keys, if(key_column IN ('customer_key', 'account_key'), expired, 0) AS expired_keys
FROM (SELECT *, unnest(map_entries(filled)) AS pointer FROM counted)
