-- The running loan book by age band, with all subtotals.
-- uses: latest_loans, latest_customers
WITH book AS (
    SELECT CASE WHEN days_delinquent >= 90 THEN '90+' WHEN days_delinquent >= 60 THEN '60-89'
            WHEN days_delinquent >= 30 THEN '30-59' WHEN days_delinquent >= 1 THEN '1-29'
            WHEN days_delinquent <= 0 THEN 'current' ELSE 'unknown' END AS age_band,
        coalesce(loan_type, 'N/A') AS loan_type, coalesce(risk_band, 'N/A') AS risk_band,
        outstanding_balance::DECIMAL(28, 2) AS owed, coalesce(collateral_value, 0) AS secured
    FROM latest_loans LEFT JOIN latest_customers USING (customer_id)
    WHERE loan_status IN ('Disbursed', 'In Arrears', 'Defaulted') AND outstanding_balance > 0
)
SELECT age_band, loan_type, risk_band, count(*) AS loan_count, sum(owed)::DECIMAL(28, 2) AS outstanding_total,
    sum(greatest(owed - secured, 0))::DECIMAL(28, 2) AS unsecured_total
FROM book GROUP BY age_band, CUBE (loan_type, risk_band)
