-- The batch log of complete runs, without ids and durations.
-- uses: warehouse_steps, branch_key_changes
WITH runs AS (SELECT DISTINCT run_at FROM warehouse_steps)
SELECT run_at, coalesce(t.layer, 'Bronze -> Silver -> Gold') AS layer,
    coalesce(t.source_system, 'ALL') AS source_system,
    'Success' AS load_status, coalesce(sum(rows_extracted), 0)::BIGINT AS total_rows_processed
FROM (SELECT *, unnest((SELECT list(run_at) FROM runs)) AS run_at FROM warehouse_tables) t
LEFT JOIN warehouse_steps USING (run_at, target_object)
GROUP BY run_at, ROLLUP (t.layer, t.source_system)
UNION ALL
SELECT run_at, 'Gold', 'INTERNAL', 'Success', count(resolved_at)
FROM runs LEFT JOIN branch_key_changes ON resolved_at = run_at GROUP BY run_at
