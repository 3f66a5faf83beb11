-- Each record with a good key and a known account, once.
-- uses: transaction_records, latest_accounts
SELECT DISTINCT t.record_no, transaction_id, account_id, amount, debit_credit, currency, status, transaction_date_time,
    t.created_at, customer_id, account_type, a.branch_id AS home_branch_id
FROM transaction_records t JOIN latest_accounts a USING (account_id) WHERE starts_with(transaction_id, 'TXN')
