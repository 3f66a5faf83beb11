-- Accounts, activity and loans per customer.
-- uses: latest_customers, latest_accounts, latest_transactions, latest_loans
WITH owned AS (
    SELECT customer_id, is_flagged, transaction_date_time
    FROM latest_transactions JOIN latest_accounts USING (account_id)
)
SELECT customer_id, segment, risk_band,
    (SELECT count(*) FROM latest_accounts WHERE customer_id = c.customer_id) AS account_count,
    (SELECT coalesce(sum(current_balance), 0) FROM latest_accounts
        WHERE customer_id = c.customer_id AND currency_code = 'USD')::DECIMAL(28, 2) AS usd_balance,
    (SELECT count(*) FROM owned WHERE customer_id = c.customer_id) AS transaction_count,
    (SELECT count(*) FROM owned WHERE customer_id = c.customer_id AND is_flagged) AS flagged_count,
    (SELECT max(transaction_date_time) FROM owned WHERE customer_id = c.customer_id) AS last_transaction_at,
    (SELECT count(*) FROM latest_loans WHERE customer_id = c.customer_id) AS loan_count,
    (SELECT coalesce(sum(outstanding_balance), 0) FROM latest_loans
        WHERE customer_id = c.customer_id AND loan_status IN ('Disbursed', 'In Arrears', 'Defaulted')
    )::DECIMAL(28, 2) AS loan_outstanding
FROM latest_customers c
