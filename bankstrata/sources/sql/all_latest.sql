-- The newest row of every key of all six sources.
-- uses: latest_customers, latest_employees, latest_accounts, latest_branches, latest_transactions, latest_loans
SELECT 'crm_customers' AS table_name, customer_id AS business_id, * FROM latest_customers
UNION ALL BY NAME SELECT 'hrms_employees' AS table_name, employee_id AS business_id, * FROM latest_employees
UNION ALL BY NAME SELECT 'cbs_accounts' AS table_name, account_id AS business_id, * FROM latest_accounts
UNION ALL BY NAME SELECT 'cbs_branches' AS table_name, branch_id AS business_id, * FROM latest_branches
UNION ALL BY NAME SELECT 'cbs_transactions' AS table_name, transaction_id AS business_id, * FROM latest_transactions
UNION ALL BY NAME SELECT 'los_loan_applications' AS table_name, loan_id AS business_id, * FROM latest_loans
