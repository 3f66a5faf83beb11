-- Every delivered transaction row, with trimmed ids.
SELECT * REPLACE (
    nullif(trim(transaction_id, ' '), '') AS transaction_id,
    nullif(trim(account_id, ' '), '') AS account_id,
    nullif(trim(counterpart_account_id, ' '), '') AS counterpart_account_id,
    nullif(trim(branch_id, ' '), '') AS branch_id)
FROM cbs_transactions
