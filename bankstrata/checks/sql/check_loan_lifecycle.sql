-- Loans that contradict their status.
-- uses: latest_loans
WITH staged AS (
    SELECT *, loan_status IN ('Pending', 'Rejected') AS is_ungranted,
        loan_status IN ('Disbursed', 'In Arrears', 'Defaulted') AS is_running,
        is_running OR loan_status = 'Closed' AS is_paid_out,
        is_paid_out OR loan_status = 'Approved' AS is_granted
    FROM latest_loans
)
SELECT * FROM (
    SELECT loan_id, unnest([
        if(disbursed_amount > least(approved_amount, requested_amount) OR approved_amount > requested_amount
            OR approved_amount < 0 OR disbursed_amount < 0, 'amount_order', NULL),
        if(is_ungranted AND (approved_amount IS NOT NULL OR disbursed_amount IS NOT NULL), 'early_amount', NULL),
        if(is_ungranted AND concat(interest_rate, term_months, monthly_payment) <> '', 'early_terms', NULL),
        if(is_granted AND approved_amount IS NULL, 'missing_approved', NULL),
        if(is_paid_out AND disbursed_amount IS NULL, 'missing_disbursed', NULL),
        if(is_running AND outstanding_balance IS NULL, 'missing_balance', NULL),
        if(loan_status = 'Closed' AND outstanding_balance <> 0, 'closed_balance', NULL),
        if((loan_status IN ('Pending', 'Rejected', 'Approved', 'Closed') AND days_delinquent <> 0)
            OR (loan_status = 'In Arrears' AND days_delinquent = 0)
            OR (loan_status = 'Defaulted' AND days_delinquent < 90), 'delinquency', NULL)]) AS rule_name, loan_status
    FROM staged
) WHERE rule_name IS NOT NULL
