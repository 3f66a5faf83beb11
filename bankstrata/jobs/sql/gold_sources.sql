-- The gold table that each source ends in, in the order of the silver loads.
SELECT * FROM (VALUES
    (1, 'crm_customers', 'dim_customers'),
    (2, 'hrms_employees', 'dim_employees'),
    (3, 'cbs_accounts', 'dim_accounts'),
    (4, 'cbs_branches', 'dim_branches'),
    (5, 'cbs_transactions', 'fact_transactions'),
    (6, 'los_loan_applications', 'fact_loan_applications')
) AS sources(turn, table_name, gold_name)
