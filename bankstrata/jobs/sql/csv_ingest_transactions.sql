-- The typed good lines of the posting files that are not refused.
-- uses: csv_reject_report
SELECT file_name, line_no, f[1] AS transaction_id, f[2] AS account_id, f[3] AS transaction_type,
    f[4]::DECIMAL(18, 2) AS amount, f[5] AS debit_credit, f[6] AS currency, f[7]::DATE AS transaction_date,
    f[8] AS transaction_time, f[9]::TIMESTAMP AS transaction_date_time, f[10] AS channel, f[11] AS status,
    f[12]::DECIMAL(18, 2) AS balance_after, f[13] AS counterpart_account_id, f[14] AS merchant_name,
    f[15] AS merchant_category, f[16] AS reference_number, f[17] AS description, f[18] AS branch_id,
    f[19] = '1' AS is_flagged, f[20]::TIMESTAMP AS created_at
FROM posting_lines JOIN csv_reject_report USING (file_name)
WHERE line_no <> 1 AND NOT is_bad AND NOT refused
