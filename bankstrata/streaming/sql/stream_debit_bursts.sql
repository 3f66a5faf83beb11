-- Chains of at least three debits that are at most five minutes apart.
-- uses: transaction_records
WITH debits AS (
    SELECT transaction_id, account_id, transaction_date_time AS moment, bool_or(is_flagged) AS flagged
    FROM transaction_records
    WHERE debit_credit = 'D' AND transaction_id IS NOT NULL AND account_id IS NOT NULL AND moment IS NOT NULL
    GROUP BY ALL
),
gaps AS (
    SELECT *, moment > lag(moment) OVER (PARTITION BY account_id ORDER BY moment) + INTERVAL 5 MINUTES AS is_apart
    FROM debits
),
numbered AS (SELECT *, count(*) FILTER (is_apart) OVER (PARTITION BY account_id ORDER BY moment) AS burst FROM gaps)
SELECT account_id, min(moment) AS first_at, max(moment) AS last_at, count(*) AS debit_count,
    count(*) FILTER (flagged) AS flagged_count
FROM numbered GROUP BY account_id, burst HAVING debit_count >= 3
