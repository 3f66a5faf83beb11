-- The steps of the gold loads without durations.
-- uses: silver_steps, gold_sources, customer_dimension_changes, employee_dimension_writes, branch_dimension_writes
-- uses: account_versions
WITH changes(table_name, id, run_at, overwrites, starts_version) AS (
    SELECT 'crm_customers', customer_id, now, overwrites, starts_version FROM customer_dimension_changes
    UNION ALL SELECT 'hrms_employees', employee_id, now, true, false FROM employee_dimension_writes
    UNION ALL SELECT 'cbs_branches', branch_id, now, true, false FROM branch_dimension_writes
    UNION ALL SELECT 'cbs_accounts', account_id, _created_at, false, true FROM account_versions
    UNION ALL SELECT 'cbs_transactions', transaction_id, now, false, false FROM transaction_writes
    UNION ALL SELECT 'los_loan_applications', loan_id, now, true, false FROM loan_writes
),
counted AS (
    SELECT run_at, gold_name, any_value(s.rows_inserted + s.rows_updated) AS extracted,
        count(*) FILTER (is_first OR starts_version) AS inserted,
        count(*) FILTER (NOT is_first AND overwrites) AS updated,
        count(*) FILTER (NOT is_first AND starts_version) AS expired
    FROM silver_steps s JOIN gold_sources ON target_object = 'silver.' || table_name
    LEFT JOIN (SELECT *, run_at = min(run_at) OVER (PARTITION BY table_name, id) AS is_first FROM changes)
        USING (table_name, run_at)
    GROUP BY run_at, gold_name
)
SELECT run_at, 'gold.' || gold_name AS target_object, 'Success' AS step_status, extracted AS rows_extracted,
    inserted AS rows_inserted, updated AS rows_updated, expired AS rows_expired,
    extracted - inserted - updated AS rows_rejected,
    (sum(inserted) OVER (PARTITION BY gold_name ORDER BY run_at))::BIGINT AS rows_stored
FROM counted
