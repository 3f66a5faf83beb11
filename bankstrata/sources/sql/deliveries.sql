-- Each source's deliveries, with the time of the one before.
-- uses: all_records
SELECT *,
    lag(extracted_at, 1, TIMESTAMP '1900-01-01') OVER (PARTITION BY table_name ORDER BY extracted_at) AS watermark_at
FROM (SELECT DISTINCT table_name, extracted_at FROM all_records)
