-- Dates of current rows that lie in the future or are out of order.
-- uses: all_latest
WITH moments AS (
    UNPIVOT (
        SELECT table_name, business_id, COLUMNS('_date$|^date_|_date_time$|^created_at$|^updated_at$')::TIMESTAMP
        FROM all_latest
    ) ON COLUMNS(* EXCLUDE (table_name, business_id)) INTO NAME column_name VALUE moment
)
SELECT table_name, business_id, column_name, 'now' AS later_than
FROM moments WHERE moment > TIMESTAMP '2025-06-30 22:00:00' AND column_name NOT IN ('close_date', 'termination_date')
UNION ALL
SELECT table_name, business_id, early.column_name, late.column_name
FROM moments early JOIN moments late USING (table_name, business_id)
WHERE early.moment > late.moment AND early.column_name || ' ' || late.column_name IN (
    'created_at updated_at', 'open_date close_date', 'hire_date termination_date', 'application_date decision_date',
    'application_date disbursement_date', 'decision_date disbursement_date')
