-- The records that the silver loads set aside.
-- uses: silver_rows, ingested_records
WITH prefixes(table_name, prefix) AS (
    VALUES ('crm_customers', 'CUST'), ('hrms_employees', 'EMP'), ('cbs_accounts', 'ACC'), ('cbs_branches', 'BRN'),
        ('cbs_transactions', 'TXN'), ('los_loan_applications', 'LN')
),
set_aside AS (
    SELECT table_name, record_no, nullif(trim(raw_id, ' '), '') AS business_id,
        if(business_id IS NULL, 'null_key', 'invalid_key') AS reason
    FROM ingested_records JOIN prefixes USING (table_name)
    WHERE is_taken AND starts_with(business_id, prefix) IS NOT TRUE
    UNION ALL
    SELECT 'cbs_branches', record_no, branch_id, 'repeated_key' FROM branch_records WHERE starts_with(branch_id, 'BRN')
    QUALIFY row_number() OVER (PARTITION BY extracted_at, branch_id ORDER BY record_no DESC) > 1
    UNION ALL
    SELECT 'cbs_accounts', record_no, account_id, 'orphan' FROM staged_accounts
    WHERE NOT has_parent AND starts_with(account_id, 'ACC')
    UNION ALL
    SELECT 'cbs_transactions', record_no, transaction_id, 'orphan' FROM staged_transactions
    WHERE NOT has_parent AND starts_with(transaction_id, 'TXN')
)
SELECT table_name, record_no, business_id, reason, _created_at IS NOT NULL AS is_loaded
FROM set_aside LEFT JOIN silver_rows USING (table_name, business_id)
