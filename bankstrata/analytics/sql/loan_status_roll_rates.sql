-- Status moves, from one row per loan and month.
-- uses: loan_records
WITH changes AS (SELECT * FROM loan_records WHERE loan_id IS NOT NULL AND updated_at <= extracted_at),
calendar AS (
    SELECT loan_id,
        unnest(generate_series(date_trunc('month', min(updated_at)), TIMESTAMP '2025-06-01', INTERVAL 1 MONTH)) AS month
    FROM changes GROUP BY loan_id
),
states AS (
    SELECT DISTINCT ON (loan_id, month) loan_id, month, coalesce(loan_status, 'N/A') AS status, outstanding_balance
    FROM calendar JOIN changes USING (loan_id) WHERE updated_at < month + INTERVAL 1 MONTH
    ORDER BY updated_at DESC, record_no DESC
),
moves AS (
    SELECT month::DATE AS month_start, lag(status) OVER months AS from_status, status AS to_status,
        lag(outstanding_balance) OVER months AS balance
    FROM states WINDOW months AS (PARTITION BY loan_id ORDER BY month)
)
SELECT month_start, from_status, to_status, count(*) AS loan_count,
    coalesce(sum(balance), 0)::DECIMAL(28, 2) AS from_balance,
    count(*) / sum(count(*)) OVER (PARTITION BY month_start, from_status) AS roll_rate
FROM moves WHERE from_status IS NOT NULL GROUP BY month_start, from_status, to_status
