-- The cleaned rows that each transaction load stages; it scores those that have a parent.
-- uses: transaction_records, deliveries, silver_cbs_accounts
WITH ranked AS (
    SELECT DISTINCT ON (transaction_id, now) r.*, load.extracted_at AS now
    FROM transaction_records r
    JOIN deliveries own ON own.table_name = 'cbs_transactions' AND own.extracted_at = r.extracted_at
    JOIN deliveries load ON load.table_name = own.table_name AND load.extracted_at >= r.extracted_at
    WHERE created_at > own.watermark_at
    ORDER BY created_at DESC, record_no DESC
)
SELECT * EXCLUDE (extracted_at, _created_at) REPLACE (
    date_trunc('second', transaction_date_time + INTERVAL 500 MILLISECONDS) AS transaction_date_time,
    coalesce(merchant_name, 'N/A') AS merchant_name,
    coalesce(merchant_category, 'N/A') AS merchant_category,
    coalesce(reference_number, 'N/A') AS reference_number,
    coalesce(description, 'N/A') AS description,
    date_trunc('second', created_at + INTERVAL 500 MILLISECONDS) AS created_at),
    coalesce(_created_at <= now, false) AS has_parent
FROM ranked LEFT JOIN (SELECT account_id, _created_at FROM silver_cbs_accounts) USING (account_id)
WHERE extracted_at = now
