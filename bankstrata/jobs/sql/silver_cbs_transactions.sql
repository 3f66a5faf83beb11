-- The silver transactions after the last load.
-- uses: transaction_writes
SELECT * EXCLUDE (record_no, now), now AS _created_at FROM transaction_writes
