-- Granted loans with a missing, negative or overcharged payment.
-- uses: latest_loans
SELECT loan_id, loan_status, monthly_payment,
    CASE WHEN r > 0 AND term_months > 0
        THEN approved_amount * r / (1 - pow(1 + r, -term_months)) END AS expected_payment,
    CASE WHEN monthly_payment IS NULL THEN 'missing' WHEN monthly_payment < 0 THEN 'negative'
        WHEN monthly_payment > expected_payment + 1 THEN 'too_high' END AS problem
FROM (SELECT *, interest_rate / 1200 AS r FROM latest_loans)
WHERE loan_status IN ('Approved', 'Disbursed', 'In Arrears', 'Defaulted', 'Closed') AND problem IS NOT NULL
