-- The rows of all six sources as delivered, with their business key and change stamp under common names.
SELECT 'crm_customers' AS table_name, customer_id AS raw_id, updated_at AS stamp, * FROM crm_customers
UNION ALL BY NAME
SELECT 'hrms_employees' AS table_name, employee_id AS raw_id, * FROM hrms_employees
UNION ALL BY NAME
SELECT 'cbs_accounts' AS table_name, account_id AS raw_id, updated_at AS stamp, * FROM cbs_accounts
UNION ALL BY NAME
SELECT 'cbs_branches' AS table_name, branch_id AS raw_id, * FROM cbs_branches
UNION ALL BY NAME
SELECT 'cbs_transactions' AS table_name, transaction_id AS raw_id, created_at AS stamp, * FROM cbs_transactions
UNION ALL BY NAME
SELECT 'los_loan_applications' AS table_name, loan_id AS raw_id, updated_at AS stamp, * FROM los_loan_applications
