-- Records that the time watermark drops.
-- uses: ingested_records
WITH feeds AS (SELECT *, nullif(trim(raw_id, ' '), '') AS business_id FROM ingested_records WHERE NOT is_full_list)
SELECT DISTINCT table_name, record_no, business_id, extracted_at, stamp, watermark_at,
    if(stamp IS NULL, 'no_stamp', 'late') AS reason,
    EXISTS (
        SELECT * FROM feeds other
        WHERE other.is_taken AND other.table_name = missed.table_name AND other.business_id = missed.business_id
            AND other.stamp >= coalesce(missed.stamp, '-infinity')
    ) AS covered
FROM feeds missed WHERE NOT is_taken
