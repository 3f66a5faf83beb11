-- The silver employees after the last load.
-- uses: employee_writes
SELECT DISTINCT ON (employee_id) * EXCLUDE (record_no, now),
    min(now) OVER (PARTITION BY employee_id) AS _created_at, nullif(now, _created_at) AS _updated_at
FROM employee_writes ORDER BY now DESC
