-- Foreign keys of current rows that no delivery of the parent table holds.
-- uses: all_latest, all_records
WITH pointers AS (
    SELECT table_name, column_name, missing_id, CASE
        WHEN column_name = 'customer_id' THEN 'crm_customers'
        WHEN column_name = 'account_id' THEN 'cbs_accounts'
        WHEN ends_with(column_name, 'branch_id') THEN 'cbs_branches'
        ELSE 'hrms_employees' END AS parent
    FROM (
        UNPIVOT all_latest ON customer_id, account_id, branch_id, onboarding_branch_id, assigned_employee_id,
            manager_employee_id, manager_id, loan_officer_employee_id
        INTO NAME column_name VALUE missing_id
    )
)
SELECT p.table_name, column_name, missing_id, count(*) AS orphan_rows
FROM pointers p ANTI JOIN all_records r ON r.table_name = parent AND trim(raw_id, ' ') = missing_id
GROUP BY ALL
