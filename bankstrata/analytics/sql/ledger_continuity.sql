-- Breaks in each account's running balance.
-- uses: latest_transactions
WITH gaps AS (
    SELECT account_id, transaction_date_time, balance_after::DECIMAL(28, 2)
        - lag(balance_after) OVER (PARTITION BY account_id ORDER BY transaction_date_time, transaction_id)
        - CASE debit_credit WHEN 'C' THEN amount WHEN 'D' THEN -amount END AS gap
    FROM latest_transactions WHERE status = 'Completed' AND account_id IS NOT NULL AND transaction_date_time IS NOT NULL
)
SELECT account_id, count(*) AS posting_count, count(gap) AS checked_count, count(*) FILTER (gap <> 0) AS break_count,
    max(abs(gap))::DECIMAL(28, 2) AS largest_gap, min(transaction_date_time) FILTER (gap <> 0) AS first_break_at
FROM gaps GROUP BY account_id
