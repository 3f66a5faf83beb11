-- Every account and time at which a trail from a flagged transfer ends.
-- uses: latest_transactions
WITH RECURSIVE transfers AS (
    SELECT * FROM latest_transactions
    WHERE status = 'Completed' AND debit_credit = 'D' AND transaction_type IN ('Transfer', 'Wire Transfer')
        AND transaction_date_time IS NOT NULL AND account_id <> counterpart_account_id
),
trails(account_id, ended_at, is_start) AS (
    SELECT counterpart_account_id, transaction_date_time, true FROM transfers WHERE is_flagged
    UNION
    SELECT counterpart_account_id, transaction_date_time, false
    FROM trails JOIN transfers USING (account_id) WHERE transaction_date_time > ended_at
)
SELECT account_id, min(ended_at) AS reached_at, bool_or(is_start) AS is_direct FROM trails GROUP BY account_id
