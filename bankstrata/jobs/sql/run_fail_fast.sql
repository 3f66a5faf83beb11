-- Each table's state when the first load that fails the gate ends the run.
-- uses: warehouse_steps, dq_gate_verdicts
WITH failure AS (
    SELECT checked_at AS failed_at, turn AS failed_turn, 'silver.' || table_name AS failed_table, error_code
    FROM dq_gate_verdicts JOIN gold_sources USING (table_name) WHERE NOT passed ORDER BY checked_at, turn LIMIT 1
),
finished AS (
    SELECT target_object, max(run_at) AS loaded_at, arg_max(rows_stored, run_at) AS stored
    FROM warehouse_steps s
    WHERE NOT EXISTS (
        SELECT * FROM failure
        WHERE run_at > failed_at
            OR (run_at = failed_at AND (layer = 'Gold' OR (layer = 'Silver' AND turn >= failed_turn))))
    GROUP BY target_object
)
SELECT target_object, coalesce(loaded_at, TIMESTAMP '1900-01-01') AS last_loaded, coalesce(stored, 0) AS rows_stored,
    CASE WHEN error_code IS NOT NULL THEN 'Failed' WHEN loaded_at IS NOT NULL THEN 'Success' END AS last_status,
    error_code
FROM warehouse_tables LEFT JOIN finished USING (target_object) LEFT JOIN failure ON failed_table = target_object
