-- Debit legs with their mirrored credit legs.
-- uses: transaction_records
WITH legs AS (
    SELECT DISTINCT transaction_id, account_id, counterpart_account_id, debit_credit, amount, currency,
        transaction_date_time AS moment
    FROM transaction_records
    WHERE status = 'Completed' AND transaction_type IN ('Transfer', 'Wire Transfer') AND transaction_id IS NOT NULL
)
SELECT d.transaction_id AS debit_transaction_id, c.transaction_id AS credit_transaction_id,
    d.account_id AS from_account_id, c.account_id AS to_account_id, amount, currency,
    d.moment AS debited_at, c.moment AS credited_at
FROM legs d JOIN legs c USING (amount, currency)
WHERE d.debit_credit = 'D' AND c.debit_credit = 'C' AND d.account_id = c.counterpart_account_id
    AND c.account_id = d.counterpart_account_id AND c.moment BETWEEN d.moment AND d.moment + INTERVAL 24 HOURS
