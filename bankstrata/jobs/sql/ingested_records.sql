-- Every delivered row with its lineage, whether bronze takes it, and whether bronze still holds it at the end.
-- uses: all_records, deliveries
SELECT *,
    upper(split_part(table_name, '_', 1)) AS _source_system,
    extracted_at::DATE AS _batch_date,
    extracted_at AS _load_timestamp,
    table_name IN ('hrms_employees', 'cbs_branches') AS is_full_list,
    is_full_list OR coalesce(stamp > watermark_at, false) AS is_taken,
    if(is_full_list, extracted_at = max(extracted_at) OVER (PARTITION BY table_name), is_taken) AS is_stored
FROM all_records JOIN deliveries USING (table_name, extracted_at)
