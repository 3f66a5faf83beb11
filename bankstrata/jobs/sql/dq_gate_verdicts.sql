-- Whether each load passes the gate.
-- uses: quality_scores
SELECT table_name, checked_at, count(*) AS checks_run,
    count(*) FILTER (severity = 'Critical') AS critical_checks,
    count(*) FILTER (severity = 'Warning') AS warning_checks,
    count(*) FILTER (severity = 'Info') AS info_checks,
    critical_checks = 0 AS passed,
    CASE WHEN NOT passed THEN 50000 + list_position(
        ['cbs_accounts', 'cbs_branches', 'cbs_transactions', 'crm_customers', 'hrms_employees',
            'los_loan_applications'], table_name) END AS error_code
FROM quality_scores GROUP BY table_name, checked_at
