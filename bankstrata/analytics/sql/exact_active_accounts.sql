-- The true counts that the active-account estimates approximate.
-- uses: transaction_records
WITH activity AS (
    SELECT DISTINCT channel, transaction_date, account_id FROM transaction_records
    WHERE transaction_date IS NOT NULL AND account_id IS NOT NULL
)
SELECT d.channel, d.transaction_date,
    count(DISTINCT account_id) FILTER (a.transaction_date = d.transaction_date) AS accounts_1d,
    count(DISTINCT account_id) AS accounts_30d
FROM (SELECT DISTINCT channel, transaction_date FROM activity) d
JOIN activity a ON a.channel IS NOT DISTINCT FROM d.channel AND d.transaction_date - a.transaction_date BETWEEN 0 AND 29
GROUP BY ALL
