-- The account and customer state in force at each transaction.
-- uses: latest_transactions, account_records, customer_records
WITH accounts AS (
    SELECT DISTINCT ON (account_id, updated_at) * FROM account_records WHERE updated_at <= extracted_at
    ORDER BY record_no DESC
),
customers AS (
    SELECT DISTINCT ON (customer_id, updated_at) * FROM customer_records WHERE updated_at <= extracted_at
    ORDER BY record_no DESC
)
SELECT transaction_id, t.account_id, transaction_date_time, a.updated_at AS account_updated_at, account_status,
    overdraft_limit, a.customer_id, c.updated_at AS customer_updated_at, segment, risk_band
FROM latest_transactions t
ASOF LEFT JOIN accounts a ON a.account_id = t.account_id AND transaction_date_time >= a.updated_at
ASOF LEFT JOIN customers c ON c.customer_id = a.customer_id AND transaction_date_time >= c.updated_at
