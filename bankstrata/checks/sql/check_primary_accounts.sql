-- Holders without exactly one primary account.
-- uses: latest_accounts
SELECT customer_id, count(*) AS total_accounts, count(*) FILTER (is_primary) AS primary_accounts,
    if(primary_accounts = 0, 'none', 'multiple') AS problem
FROM latest_accounts WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING primary_accounts <> 1
