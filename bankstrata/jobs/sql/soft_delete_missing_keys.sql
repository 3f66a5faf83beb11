-- The presence of every employee and branch across the full lists.
-- uses: deliveries
WITH lists AS (
    SELECT *, lead(extracted_at) OVER (PARTITION BY table_name ORDER BY extracted_at) AS next_at
    FROM deliveries WHERE table_name IN ('hrms_employees', 'cbs_branches')
),
listed AS (
    SELECT *, lag(extracted_at) OVER (PARTITION BY table_name, business_id ORDER BY extracted_at) AS seen_before
    FROM (SELECT DISTINCT table_name, extracted_at, trim(raw_id, ' ') AS business_id FROM all_records)
    JOIN lists USING (table_name, extracted_at) WHERE business_id <> ''
)
SELECT table_name, business_id, min(extracted_at) AS first_seen_at, max(extracted_at) AS last_seen_at,
    bool_and(next_at IS NOT NULL) AS is_deleted, if(is_deleted, max(next_at), NULL) AS deleted_at,
    count(*) FILTER (seen_before < watermark_at) AS times_revived
FROM listed GROUP BY table_name, business_id
