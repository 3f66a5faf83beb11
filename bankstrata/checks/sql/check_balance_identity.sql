-- Accounts whose three amounts are missing, negative or do not add up.
-- uses: latest_accounts
SELECT account_id, current_balance, available_balance, overdraft_limit,
    (available_balance::DECIMAL(28, 2) - current_balance - overdraft_limit)::DECIMAL(28, 2) AS balance_gap,
    balance_gap IS NULL AS has_null,
    (available_balance < 0 OR overdraft_limit < 0) IS TRUE AS has_negative
FROM latest_accounts WHERE has_null OR has_negative OR balance_gap <> 0
