-- The account dimension without its surrogate keys.
-- uses: account_writes, customer_versions, silver_cbs_branches, silver_hrms_employees
WITH applied AS (
    SELECT a.* EXCLUDE (current_balance, available_balance, assigned_employee_id, record_no),
        assigned_employee_id AS employee_id, c._created_at AS customer_version_at, b.branch_id AS keyed_branch_id,
        e.employee_id AS keyed_employee_id,
        [a.customer_id, c._created_at::VARCHAR, account_status, coalesce(close_date::VARCHAR, '1900-01-01'),
            coalesce(overdraft_limit::VARCHAR, '0.00'), coalesce(interest_rate::VARCHAR, '0.0000'),
            coalesce(is_primary::VARCHAR, 'false')] AS tracked
    FROM account_writes a
    ASOF JOIN customer_versions c ON c.customer_id = a.customer_id AND now >= c._created_at
    LEFT JOIN silver_cbs_branches b ON b.branch_id = a.branch_id AND b._created_at <= now
    LEFT JOIN silver_hrms_employees e ON e.employee_id = assigned_employee_id AND e._created_at <= now
),
versions AS (
    SELECT * FROM applied QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY account_id ORDER BY now)
)
SELECT * EXCLUDE (now, tracked), now AS _created_at, now::DATE AS _valid_from,
    lead(now::DATE) OVER (PARTITION BY account_id ORDER BY now) AS _valid_to, _valid_to IS NULL AS _is_active
FROM versions
