-- The silver loans after the last load.
-- uses: loan_writes
SELECT DISTINCT ON (loan_id) * EXCLUDE (record_no, now),
    min(now) OVER (PARTITION BY loan_id) AS _created_at, nullif(now, _created_at) AS _updated_at
FROM loan_writes ORDER BY now DESC
