-- The rows that each load inserts into the silver transactions.
-- uses: staged_transactions
SELECT DISTINCT ON (transaction_id) * EXCLUDE (has_parent)
FROM staged_transactions WHERE has_parent AND starts_with(transaction_id, 'TXN') ORDER BY now
