-- Monthly application cohorts from decision to payout.
-- uses: latest_loans
SELECT date_trunc('month', application_date)::DATE AS month_start, loan_type, count(*) AS applications,
    count(*) FILTER (loan_status = 'Rejected') AS rejected,
    count(*) FILTER (loan_status = 'Approved' OR is_paid_out) AS approved,
    count(*) FILTER (is_paid_out) AS disbursed,
    approved / nullif(approved + rejected, 0) AS approval_rate,
    coalesce(sum(requested_amount), 0)::DECIMAL(28, 2) AS requested_total,
    coalesce(sum(disbursed_amount) FILTER (is_paid_out), 0)::DECIMAL(28, 2) AS disbursed_total,
    median((decision_date - application_date)::DOUBLE) FILTER (decision_date >= application_date)
        AS median_decision_days
FROM (SELECT *, loan_status IN ('Disbursed', 'In Arrears', 'Defaulted', 'Closed') AS is_paid_out FROM latest_loans)
GROUP BY month_start, loan_type
