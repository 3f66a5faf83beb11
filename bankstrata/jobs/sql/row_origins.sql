-- The source records that inserted and last overwrote each gold row, without files and batch ids.
-- uses: employee_dimension_writes, branch_dimension_writes, account_versions, transaction_writes, loan_writes
WITH changes(target_object, source_system, business_id, now, record_no, starts_version, overwrites) AS (
    SELECT 'gold.dim_customers', 'CRM', customer_id, now, record_no, starts_version, overwrites
    FROM customer_dimension_changes JOIN customer_writes USING (customer_id, now)
    UNION ALL SELECT 'gold.dim_employees', 'HRMS', employee_id, now, record_no, false, true
    FROM employee_dimension_writes JOIN employee_writes USING (employee_id, now)
    UNION ALL SELECT 'gold.dim_branches', 'CBS', branch_id, now, record_no, false, true
    FROM branch_dimension_writes
    JOIN (SELECT branch_id, extracted_at AS now, max(record_no) AS record_no FROM branch_records GROUP BY ALL)
        USING (branch_id, now)
    UNION ALL SELECT 'gold.dim_accounts', 'CBS', w.account_id, now, record_no, true, false
    FROM account_writes w JOIN account_versions v ON v.account_id = w.account_id AND _created_at = now
    UNION ALL SELECT 'gold.fact_transactions', 'CBS', transaction_id, now, record_no, true, false
    FROM transaction_writes
    UNION ALL SELECT 'gold.fact_loan_applications', 'LOS', loan_id, now, record_no, false, true FROM loan_writes
),
inserts AS (
    SELECT * FROM changes QUALIFY starts_version OR now = min(now) OVER (PARTITION BY target_object, business_id)
),
lives AS (SELECT *, lead(now) OVER (PARTITION BY target_object, business_id ORDER BY now) AS expired_at FROM inserts)
SELECT l.target_object, l.business_id, l.now AS inserted_at, l.source_system, l.record_no AS inserted_record_no,
    max(c.now) AS overwritten_at, arg_max(c.record_no, c.now) AS overwritten_record_no
FROM lives l LEFT JOIN changes c ON c.target_object = l.target_object AND c.business_id = l.business_id
    AND c.overwrites AND c.now > l.now AND c.now <= coalesce(expired_at, c.now)
GROUP BY ALL
