-- The account version in force when each transaction happened, without surrogate keys.
-- uses: transaction_facts
WITH events AS (
    SELECT transaction_id, keyed_account_id AS account_id, account_version_at AS loaded_version_at,
        coalesce(transaction_date_time::DATE, transaction_date) AS event_date
    FROM transaction_facts
),
versions AS (SELECT *, _created_at = min(_created_at) OVER (PARTITION BY account_id) AS is_first FROM account_versions)
SELECT transaction_id, account_id, event_date,
    CASE WHEN event_date IS NULL AND _created_at = loaded_version_at THEN 'undated'
        WHEN event_date < _valid_from AND is_first THEN 'earliest'
        WHEN event_date >= _valid_from AND (_valid_to IS NULL OR _valid_to > event_date) THEN 'in_force'
    END AS key_basis,
    _created_at AS account_version_at, account_status, _created_at <> loaded_version_at AS differs_from_load
FROM events JOIN versions USING (account_id) WHERE key_basis IS NOT NULL
