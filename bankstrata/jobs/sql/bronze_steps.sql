-- The bronze step log without durations.
-- uses: ingested_records
SELECT extracted_at AS run_at, 'bronze.' || table_name AS target_object,
    if(is_full_list, 'Full: Truncate & Insert', 'Incremental: Append-Only') AS load_type, 'Success' AS step_status,
    count(*) AS rows_extracted, count(*) FILTER (is_taken) AS rows_inserted,
    rows_extracted - rows_inserted AS rows_rejected,
    if(is_full_list, rows_inserted, sum(rows_inserted) OVER (PARTITION BY table_name ORDER BY extracted_at))::BIGINT
        AS rows_stored
FROM ingested_records GROUP BY table_name, extracted_at, is_full_list
