-- The cleaned rows that each account load stages; it scores those that have a parent.
-- uses: account_records, deliveries, silver_crm_customers
WITH ranked AS (
    SELECT DISTINCT ON (account_id, now) r.*, load.extracted_at AS now
    FROM account_records r
    JOIN deliveries own ON own.table_name = 'cbs_accounts' AND own.extracted_at = r.extracted_at
    JOIN deliveries load ON load.table_name = own.table_name AND load.extracted_at >= r.extracted_at
    WHERE updated_at > own.watermark_at
    ORDER BY updated_at DESC, record_no DESC
)
SELECT * EXCLUDE (extracted_at, _created_at) REPLACE (
    coalesce(account_status, if(close_date <= now, 'Closed', 'N/A')) AS account_status,
    if(account_status = 'Closed' AND close_date > now, NULL, close_date) AS close_date,
    coalesce(available_balance, try_cast(current_balance::DECIMAL(28, 2) + overdraft_limit AS DECIMAL(18, 2)))
        AS available_balance,
    if(account_type IN ('Savings', 'Business Savings', 'Certificate of Deposit') AND overdraft_limit IS NOT NULL,
        0, overdraft_limit) AS overdraft_limit,
    created_at::DATE AS created_at,
    if(updated_at <= now, updated_at::DATE, NULL) AS updated_at),
    coalesce(_created_at <= now, false) AS has_parent
FROM ranked LEFT JOIN (SELECT customer_id, _created_at FROM silver_crm_customers) USING (customer_id)
WHERE extracted_at = now
