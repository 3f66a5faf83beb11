-- Each transaction's newest row.
-- uses: transaction_records
SELECT DISTINCT ON (transaction_id) * FROM transaction_records WHERE transaction_id IS NOT NULL
ORDER BY created_at DESC NULLS LAST, record_no DESC
