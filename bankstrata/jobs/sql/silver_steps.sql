-- The successful silver steps without durations.
-- uses: customer_writes, employee_writes, account_writes, branch_writes, transaction_writes, loan_writes
WITH staged(table_name, id, run_at) AS (
    SELECT 'crm_customers', customer_id, now FROM staged_customers WHERE starts_with(customer_id, 'CUST')
    UNION SELECT 'hrms_employees', employee_id, now FROM staged_employees WHERE starts_with(employee_id, 'EMP')
    UNION SELECT 'cbs_accounts', account_id, now FROM staged_accounts
        WHERE has_parent AND starts_with(account_id, 'ACC')
    UNION SELECT 'cbs_branches', branch_id, extracted_at FROM branch_records WHERE starts_with(branch_id, 'BRN')
    UNION SELECT 'cbs_transactions', transaction_id, now FROM staged_transactions
        WHERE has_parent AND starts_with(transaction_id, 'TXN')
    UNION SELECT 'los_loan_applications', loan_id, now FROM staged_loans WHERE starts_with(loan_id, 'LN')
),
written(table_name, id, run_at) AS (
    SELECT 'crm_customers', customer_id, now FROM customer_writes
    UNION SELECT 'hrms_employees', employee_id, now FROM employee_writes
    UNION SELECT 'cbs_accounts', account_id, now FROM account_writes
    UNION SELECT 'cbs_branches', branch_id, now FROM branch_writes
    UNION SELECT 'cbs_transactions', transaction_id, now FROM transaction_writes
    UNION SELECT 'los_loan_applications', loan_id, now FROM loan_writes
)
SELECT run_at, 'silver.' || table_name AS target_object, 'Success' AS step_status, count(id) AS rows_extracted,
    count(*) FILTER (is_first) AS rows_inserted, count(*) FILTER (NOT is_first) AS rows_updated,
    rows_extracted - rows_inserted - rows_updated AS rows_rejected,
    (sum(rows_inserted) OVER (PARTITION BY table_name ORDER BY run_at))::BIGINT AS rows_stored
FROM (SELECT table_name, extracted_at AS run_at FROM deliveries)
LEFT JOIN staged USING (table_name, run_at)
LEFT JOIN (SELECT *, run_at = min(run_at) OVER (PARTITION BY table_name, id) AS is_first FROM written)
    USING (table_name, run_at, id)
GROUP BY table_name, run_at
