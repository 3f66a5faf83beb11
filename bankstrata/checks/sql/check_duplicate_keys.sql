-- Null and repeated business ids within each delivery.
-- uses: all_records
WITH contents AS (
    SELECT table_name, extracted_at, nullif(trim(raw_id, ' '), '') AS business_id, record_no,
        struct_pack(*COLUMNS(* EXCLUDE (
            raw_id, record_no, customer_id, employee_id, account_id, branch_id, transaction_id, loan_id))) AS details,
        [if(table_name = 'crm_customers', NULL, customer_id), if(table_name = 'cbs_accounts', NULL, account_id),
            if(table_name = 'cbs_branches', NULL, branch_id)] AS parents
    FROM all_records
)
SELECT table_name, extracted_at, business_id, count(*) AS row_count, count(DISTINCT record_no) AS record_count,
    count(DISTINCT (details, parents)) AS version_count
FROM contents GROUP BY table_name, extracted_at, business_id HAVING business_id IS NULL OR row_count > 1
