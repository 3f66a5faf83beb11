-- The branches compared on staff, customers, accounts, transactions and lending.
-- uses: employee_dimension, branch_dimension, transaction_facts, loan_facts, branch_key_resolutions
WITH branches AS (
    SELECT b.branch_id, branch_name, region, e.employee_name AS manager_name
    FROM branch_dimension b LEFT JOIN employee_dimension e ON e.employee_id = b.keyed_manager_id
    UNION ALL SELECT NULL, NULL, NULL, NULL
),
items AS (
    SELECT 'employee' AS kind, keyed_branch_id, salary
    FROM employee_dimension JOIN branch_key_resolutions ON dimension = 'dim_employees' AND entity_id = employee_id
    WHERE is_active
    UNION ALL BY NAME SELECT 'customer' AS kind, keyed_branch_id
    FROM customer_versions c JOIN branch_key_resolutions r
        ON dimension = 'dim_customers' AND entity_id = customer_id AND r._created_at = c._created_at
    WHERE _is_active
    UNION ALL BY NAME SELECT 'account' AS kind, keyed_branch_id FROM account_versions WHERE _is_active
    UNION ALL BY NAME SELECT 'transaction' AS kind, keyed_branch_id, is_flagged FROM transaction_facts
    UNION ALL BY NAME SELECT 'loan' AS kind, keyed_branch_id, loan_status, outstanding_balance FROM loan_facts
)
SELECT branch_id, branch_name, region, manager_name,
    count(*) FILTER (kind = 'employee') AS active_employees,
    coalesce(sum(salary), 0)::DECIMAL(28, 2) AS payroll,
    count(*) FILTER (kind = 'customer') AS customer_count,
    count(*) FILTER (kind = 'account') AS account_count,
    count(*) FILTER (kind = 'transaction') AS transaction_count,
    count(*) FILTER (is_flagged) AS flagged_count,
    count(*) FILTER (kind = 'loan') AS loan_count,
    coalesce(sum(outstanding_balance) FILTER (loan_status IN ('Disbursed', 'In Arrears', 'Defaulted')), 0)
        ::DECIMAL(28, 2) AS loan_outstanding,
    coalesce(sum(outstanding_balance) FILTER (loan_status IN ('In Arrears', 'Defaulted')), 0)
        ::DECIMAL(28, 2) AS loan_overdue
FROM branches LEFT JOIN items ON keyed_branch_id IS NOT DISTINCT FROM branch_id
GROUP BY ALL
