-- Monthly flows by branch, region and bank.
-- uses: latest_transactions, latest_accounts, latest_branches
WITH placed AS (
    SELECT date_trunc('month', transaction_date)::DATE AS month_start, currency, coalesce(b.region, 'N/A') AS region,
        coalesce(b.branch_id, 'N/A') AS branch_id, t.account_id, debit_credit, amount, is_flagged
    FROM latest_transactions t
    LEFT JOIN latest_accounts a ON a.account_id = t.account_id
    LEFT JOIN latest_branches b ON b.branch_id = a.branch_id
    WHERE status = 'Completed' AND transaction_date IS NOT NULL
)
SELECT month_start, currency,
    CASE grouping(region, branch_id) WHEN 0 THEN 'branch' WHEN 1 THEN 'region' ELSE 'bank' END AS grain,
    region, branch_id, count(*) AS transaction_count,
    coalesce(sum(amount) FILTER (debit_credit = 'C'), 0)::DECIMAL(28, 2) AS credit_amount,
    coalesce(sum(amount) FILTER (debit_credit = 'D'), 0)::DECIMAL(28, 2) AS debit_amount,
    count(*) FILTER (is_flagged) AS flagged_count, count(DISTINCT account_id) AS active_accounts
FROM placed GROUP BY month_start, currency, ROLLUP (region, branch_id)
