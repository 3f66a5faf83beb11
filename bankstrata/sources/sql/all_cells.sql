-- Every value of every delivered row as text, nulls included.
WITH described AS (
    SELECT 'crm_customers' AS table_name, customer_id AS raw_id, extracted_at, record_no,
        [COLUMNS(* EXCLUDE (extracted_at, record_no))::VARCHAR] FROM crm_customers
    UNION ALL BY NAME
    SELECT 'hrms_employees' AS table_name, employee_id AS raw_id, extracted_at, record_no,
        [COLUMNS(* EXCLUDE (extracted_at, record_no))::VARCHAR] FROM hrms_employees
    UNION ALL BY NAME
    SELECT 'cbs_accounts' AS table_name, account_id AS raw_id, extracted_at, record_no,
        [COLUMNS(* EXCLUDE (extracted_at, record_no))::VARCHAR] FROM cbs_accounts
    UNION ALL BY NAME
    SELECT 'cbs_branches' AS table_name, branch_id AS raw_id, extracted_at, record_no,
        [COLUMNS(* EXCLUDE (extracted_at, record_no))::VARCHAR] FROM cbs_branches
    UNION ALL BY NAME
    SELECT 'cbs_transactions' AS table_name, transaction_id AS raw_id, extracted_at, record_no,
        [COLUMNS(* EXCLUDE (extracted_at, record_no))::VARCHAR] FROM cbs_transactions
    UNION ALL BY NAME
    SELECT 'los_loan_applications' AS table_name, loan_id AS raw_id, extracted_at, record_no,
        [COLUMNS(* EXCLUDE (extracted_at, record_no))::VARCHAR] FROM los_loan_applications
)
SELECT table_name, raw_id, extracted_at, record_no, column_name, cell[1] AS value_text, data_type = 'VARCHAR' AS is_text
FROM (
    UNPIVOT described ON COLUMNS(* EXCLUDE (table_name, raw_id, extracted_at, record_no))
    INTO NAME column_name VALUE cell
)
JOIN (SELECT DISTINCT table_name, column_name, data_type FROM information_schema.columns)
    USING (table_name, column_name)
