-- Each account's runs of equal status.
-- uses: account_records
WITH states AS (
    SELECT DISTINCT ON (account_id, updated_at) * FROM account_records
    WHERE account_id IS NOT NULL AND updated_at <= extracted_at ORDER BY record_no DESC
),
starts AS (
    SELECT * FROM states WINDOW history AS (PARTITION BY account_id ORDER BY updated_at)
    QUALIFY row_number() OVER history = 1 OR account_status IS DISTINCT FROM lag(account_status) OVER history
)
SELECT account_id, (row_number() OVER runs)::INT AS version_no, account_status,
    lag(account_status) OVER runs AS previous_status, updated_at AS valid_from, lead(updated_at) OVER runs AS valid_to,
    valid_to IS NULL AS is_current
FROM starts WINDOW runs AS (PARTITION BY account_id ORDER BY updated_at)
