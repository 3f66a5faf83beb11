-- The silver accounts after the last load.
-- uses: account_writes
SELECT DISTINCT ON (account_id) * EXCLUDE (record_no, now),
    min(now) OVER (PARTITION BY account_id) AS _created_at, nullif(now, _created_at) AS _updated_at
FROM account_writes ORDER BY now DESC
