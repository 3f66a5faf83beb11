-- Monthly dues, from one row per loan and instalment.
-- uses: latest_loans
WITH instalments AS (
    SELECT loan_type, disbursement_date, term_months AS n, interest_rate / 1200 AS r,
        if(r = 0, disbursed_amount / n, disbursed_amount * r / (1 - pow(1 + r, -n))) AS payment,
        unnest(generate_series(1, term_months)) AS k
    FROM latest_loans
    WHERE loan_status IN ('Disbursed', 'In Arrears') AND disbursement_date IS NOT NULL AND disbursed_amount > 0
        AND interest_rate BETWEEN 0 AND 40 AND term_months BETWEEN 1 AND 600
)
SELECT (date_trunc('month', disbursement_date) + to_months(k::INT))::DATE AS month_start, loan_type,
    count(*) AS instalment_count, sum(payment * pow(1 + r, k - n - 1)) AS principal_due,
    sum(payment * (1 - pow(1 + r, k - n - 1))) AS interest_due
FROM instalments GROUP BY ALL
