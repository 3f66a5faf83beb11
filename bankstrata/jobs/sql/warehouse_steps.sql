-- The successful steps of all three layers.
-- uses: bronze_steps, silver_steps, gold_steps, warehouse_tables
SELECT t.*, run_at, rows_extracted, rows_stored
FROM (FROM bronze_steps UNION ALL BY NAME FROM silver_steps UNION ALL BY NAME FROM gold_steps)
JOIN warehouse_tables t USING (target_object)
