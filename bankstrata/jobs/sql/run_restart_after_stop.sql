-- Each table's state after uninterrupted runs, which a restarted run must equal.
-- uses: warehouse_steps
WITH finished AS (
    SELECT target_object, max(run_at) AS loaded_at, arg_max(rows_stored, run_at) AS stored
    FROM warehouse_steps GROUP BY target_object
),
raw AS (SELECT table_name, count(DISTINCT raw_id) AS raw_ids FROM ingested_records WHERE is_stored GROUP BY table_name)
SELECT t.target_object, coalesce(own.stored, 0) AS rows_stored,
    coalesce(if(layer = 'Bronze', raw_ids, silver.stored), 0) AS distinct_ids,
    if(t.target_object IN ('gold.dim_customers', 'gold.dim_accounts'), distinct_ids, NULL) AS active_rows,
    coalesce(own.loaded_at, TIMESTAMP '1900-01-01') AS last_loaded
FROM warehouse_tables t
LEFT JOIN raw USING (table_name)
LEFT JOIN finished own ON own.target_object = t.target_object
LEFT JOIN finished silver ON silver.target_object = 'silver.' || t.table_name
