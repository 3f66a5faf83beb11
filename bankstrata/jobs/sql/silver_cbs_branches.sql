-- The silver branches after the last load.
-- uses: branch_writes
SELECT DISTINCT ON (branch_id) * EXCLUDE (record_no, now),
    min(now) OVER (PARTITION BY branch_id) AS _created_at, nullif(now, _created_at) AS _updated_at
FROM branch_writes ORDER BY now DESC
