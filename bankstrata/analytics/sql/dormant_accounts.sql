-- Active accounts without activity by their holder for 90 days.
-- uses: latest_accounts, latest_transactions
SELECT account_id, customer_id, currency_code, current_balance, last_activity_date,
    (DATE '2025-06-30' - coalesce(last_activity_date, open_date))::INT AS idle_days
FROM latest_accounts LEFT JOIN (
    SELECT account_id, max(transaction_date) AS last_activity_date FROM latest_transactions
    WHERE status = 'Completed' AND transaction_date <= DATE '2025-06-30'
        AND coalesce(transaction_type, '') NOT IN ('Fee', 'Interest')
    GROUP BY account_id
) USING (account_id)
WHERE account_status = 'Active' AND idle_days >= 90
