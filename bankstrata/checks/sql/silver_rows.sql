-- The rows of all six silver tables.
-- uses: silver_crm_customers, silver_hrms_employees, silver_cbs_accounts, silver_cbs_branches
-- uses: silver_cbs_transactions, silver_los_loans
SELECT 'crm_customers' AS table_name, customer_id AS business_id, * FROM silver_crm_customers
UNION ALL BY NAME SELECT 'hrms_employees' AS table_name, employee_id AS business_id, * FROM silver_hrms_employees
UNION ALL BY NAME SELECT 'cbs_accounts' AS table_name, account_id AS business_id, * FROM silver_cbs_accounts
UNION ALL BY NAME SELECT 'cbs_branches' AS table_name, branch_id AS business_id, * FROM silver_cbs_branches
UNION ALL BY NAME SELECT 'cbs_transactions' AS table_name, transaction_id AS business_id, * FROM silver_cbs_transactions
UNION ALL BY NAME SELECT 'los_loan_applications' AS table_name, loan_id AS business_id, * FROM silver_los_loans
