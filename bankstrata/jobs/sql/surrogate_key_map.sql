-- Transaction ids numbered by first delivery, then by id.
-- uses: transaction_records
SELECT transaction_id, row_number() OVER (ORDER BY min(extracted_at), transaction_id) AS transaction_key,
    min(extracted_at) AS assigned_at
FROM transaction_records WHERE transaction_id IS NOT NULL GROUP BY transaction_id
