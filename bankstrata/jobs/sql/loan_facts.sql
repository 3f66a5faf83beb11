-- The loan fact without its surrogate keys.
-- uses: silver_los_loans, customer_versions, silver_cbs_branches, silver_hrms_employees
SELECT l.* EXCLUDE (customer_id, branch_id, loan_officer_employee_id, now) REPLACE (first_created AS created_at),
    c.customer_id AS keyed_customer_id, c._created_at AS customer_version_at, b.branch_id AS keyed_branch_id,
    e.employee_id AS keyed_employee_id
FROM (SELECT *, coalesce(_updated_at, _created_at) AS now FROM silver_los_loans) l
JOIN (SELECT DISTINCT ON (loan_id) loan_id, created_at AS first_created FROM loan_writes ORDER BY now) USING (loan_id)
ASOF LEFT JOIN customer_versions c ON c.customer_id = l.customer_id AND now >= c._created_at
LEFT JOIN silver_cbs_branches b ON b.branch_id = l.branch_id AND b._created_at <= now
LEFT JOIN silver_hrms_employees e ON e.employee_id = loan_officer_employee_id AND e._created_at <= now
