-- Employees and branches with their deletion flags and what still points to them, without surrogate keys.
-- uses: soft_delete_missing_keys, employee_dimension, branch_dimension, account_versions, loan_facts
WITH entities AS (
    SELECT 'hrms_employees' AS table_name, 'dim_employees' AS dimension, employee_id AS business_id,
        employee_name AS entity_name, is_active,
        (SELECT count(*) FROM account_versions WHERE _is_active AND keyed_employee_id = e.employee_id)
            AS linked_accounts,
        (SELECT count(*) FROM loan_facts WHERE keyed_employee_id = e.employee_id) AS linked_loans
    FROM employee_dimension e
    UNION ALL
    SELECT 'cbs_branches', 'dim_branches', branch_id, branch_name, is_active,
        (SELECT count(*) FROM account_versions WHERE _is_active AND keyed_branch_id = b.branch_id),
        (SELECT count(*) FROM loan_facts WHERE keyed_branch_id = b.branch_id)
    FROM branch_dimension b
)
SELECT dimension, business_id AS entity_id, entity_name, is_active, is_deleted, deleted_at,
    linked_accounts, linked_loans
FROM entities JOIN soft_delete_missing_keys USING (table_name, business_id)
