-- The transactions whose first record came before their account.
-- uses: transaction_records, account_records
SELECT transaction_id, account_id, amount, extracted_at AS quarantined_at, known_at AS released_at
FROM (
    SELECT DISTINCT ON (transaction_id) * FROM transaction_records WHERE transaction_id IS NOT NULL
    ORDER BY extracted_at, record_no
)
LEFT JOIN (SELECT account_id, min(extracted_at) AS known_at FROM account_records GROUP BY account_id) USING (account_id)
WHERE known_at IS NULL OR known_at > extracted_at
