-- The fate of every delivered transaction row.
-- uses: transaction_writes
WITH fated AS (
    SELECT r.extracted_at, r.currency, r.amount, CASE
        WHEN (r.created_at > watermark_at) IS NOT TRUE THEN 'watermark'
        WHEN starts_with(r.transaction_id, 'TXN') IS NOT TRUE THEN 'bad_key'
        WHEN r.record_no = w.record_no AND row_number() OVER (PARTITION BY r.record_no) = 1 THEN 'loaded'
        WHEN w.record_no IS NOT NULL THEN 'duplicate'
        ELSE 'orphan' END AS fate
    FROM transaction_records r
    JOIN deliveries d ON d.table_name = 'cbs_transactions' AND d.extracted_at = r.extracted_at
    LEFT JOIN transaction_writes w ON w.transaction_id = r.transaction_id
)
SELECT extracted_at, currency, fate, count(*) AS row_count, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount
FROM fated GROUP BY ALL
