-- The ten merchants with the highest dollar spend per segment and month.
-- uses: latest_transactions, latest_accounts, latest_customers
WITH totals AS (
    SELECT segment, date_trunc('month', transaction_date)::DATE AS month_start,
        upper(trim(merchant_name, ' ')) AS merchant, sum(amount)::DECIMAL(28, 2) AS spend,
        count(*) AS transaction_count, count(DISTINCT customer_id) AS customer_count
    FROM latest_transactions JOIN latest_accounts USING (account_id) JOIN latest_customers USING (customer_id)
    WHERE status = 'Completed' AND currency = 'USD' AND debit_credit = 'D' AND amount IS NOT NULL
        AND transaction_date IS NOT NULL AND merchant <> ''
    GROUP BY ALL
)
SELECT segment, month_start,
    (row_number() OVER (PARTITION BY segment, month_start ORDER BY spend DESC, merchant))::INT AS spend_rank,
    merchant, spend, transaction_count, customer_count
FROM totals QUALIFY spend_rank <= 10
