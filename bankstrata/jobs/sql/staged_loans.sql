-- The cleaned rows that each loan load scores. `factor` is the annuity factor of a granted loan.
-- uses: loan_records, deliveries
WITH ranked AS (
    SELECT DISTINCT ON (loan_id, now) r.*, load.extracted_at AS now,
        loan_status IN ('Pending', 'Rejected') AS is_early,
        if(loan_status = 'Closed', 0, outstanding_balance) AS owed,
        CASE WHEN loan_status IN ('Approved', 'Disbursed', 'In Arrears', 'Defaulted', 'Closed')
            AND interest_rate > 0 AND term_months > 0
            THEN (1 - pow(1 + interest_rate / 1200, -term_months)) / (interest_rate / 1200) END AS factor
    FROM loan_records r
    JOIN deliveries own ON own.table_name = 'los_loan_applications' AND own.extracted_at = r.extracted_at
    JOIN deliveries load ON load.table_name = own.table_name AND load.extracted_at >= r.extracted_at
    WHERE updated_at > own.watermark_at
    ORDER BY updated_at DESC, record_no DESC
)
SELECT loan_id, customer_id, branch_id, loan_officer_employee_id, loan_type, loan_status, COLUMNS('_date$'),
    requested_amount,
    coalesce(approved_amount, try_cast((monthly_payment * factor)::VARCHAR AS DECIMAL(18, 2))) AS approved_amount,
    disbursed_amount,
    try_cast(disbursed_amount::DECIMAL(28, 2) - owed AS DECIMAL(18, 2)) AS amount_paid,
    owed AS outstanding_balance,
    if(is_early, NULL, interest_rate) AS interest_rate,
    if(is_early, NULL, term_months) AS term_months,
    if(is_early, NULL, coalesce(monthly_payment, try_cast((approved_amount / factor)::VARCHAR AS DECIMAL(18, 2))))
        AS monthly_payment,
    days_delinquent,
    coalesce(collateral_type, 'N/A') AS collateral_type,
    collateral_value,
    coalesce(purpose_description, 'N/A') AS purpose_description,
    coalesce(rejection_reason, if(loan_status = 'Rejected', 'N/A', NULL)) AS rejection_reason,
    created_at::DATE AS created_at,
    if(updated_at <= now, updated_at::DATE, NULL) AS updated_at,
    record_no, now, factor
FROM ranked WHERE extracted_at = now
