-- The values of the code columns, as delivered.
-- uses: all_cells
WITH profiled(table_name, column_names) AS (VALUES
    ('crm_customers', ['segment', 'risk_band', 'gender', 'city', 'state', 'country', 'is_active', 'marketing_opt_in',
        'preferred_language']),
    ('hrms_employees', ['department', 'job_title']),
    ('cbs_accounts', ['account_type', 'account_status', 'currency_code', 'is_primary']),
    ('cbs_branches', ['branch_type', 'state', 'zip_code', 'country', 'region']),
    ('cbs_transactions', ['transaction_type', 'debit_credit', 'currency', 'channel', 'status', 'merchant_name',
        'merchant_category', 'is_flagged']),
    ('los_loan_applications', ['loan_type', 'loan_status', 'collateral_type', 'purpose_description',
        'rejection_reason'])
)
SELECT table_name, column_name, value_text, count(*) AS row_count, min(extracted_at) AS first_seen_at
FROM all_cells JOIN profiled USING (table_name) WHERE list_contains(column_names, column_name) GROUP BY ALL
