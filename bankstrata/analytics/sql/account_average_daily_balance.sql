-- Monthly figures from one row per account and day.
-- uses: latest_transactions
WITH closing AS (
    SELECT DISTINCT ON (account_id, day) account_id, transaction_date_time::DATE AS day, balance_after
    FROM latest_transactions
    WHERE status = 'Completed' AND account_id IS NOT NULL AND balance_after IS NOT NULL AND day <= DATE '2025-06-30'
    ORDER BY transaction_date_time DESC, transaction_id DESC
),
calendar AS (
    SELECT account_id, unnest(generate_series(min(day), DATE '2025-06-30', INTERVAL 1 DAY))::DATE AS day
    FROM closing GROUP BY account_id
),
months AS (
    SELECT account_id, date_trunc('month', day)::DATE AS month_start, count(*) AS day_count,
        (sum(balance_after) * 100)::HUGEINT AS cents, min(balance_after) AS lowest_balance,
        arg_max(balance_after, day) AS closing_balance, count(*) FILTER (balance_after < 0) AS overdrawn_days
    FROM calendar ASOF JOIN closing USING (account_id, day) GROUP BY ALL
)
SELECT account_id, month_start, day_count,
    ((sign(cents) * ((2 * abs(cents) + day_count) // (2 * day_count)))::DECIMAL(28, 0) * 0.01)::DECIMAL(18, 2)
        AS average_balance,
    lowest_balance, closing_balance, overdrawn_days
FROM months
