-- Fault counts per day of recording.
-- uses: transaction_records
SELECT coalesce(created_at, extracted_at)::DATE AS window_day, count(*) AS records_checked,
    count(*) - count(transaction_id) AS pk_null,
    count(*) FILTER (NOT starts_with(transaction_id, 'TXN')) AS invalid_pk,
    count(*) - count(nullif(trim(currency, ' '), '')) AS invalid_currency,
    count(*) FILTER (currency NOT IN ('CAD', 'USD', 'GBP', 'EUR')) AS new_currency,
    count(counterpart_account_id) FILTER (transaction_type NOT IN ('Transfer', 'Wire Transfer'))
        AS unexpected_counterpart,
    count(*) FILTER (greatest(transaction_date, created_at) > extracted_at) AS future_dated,
    pk_null > 0 OR invalid_pk > 0 AS is_alert
FROM transaction_records GROUP BY window_day
