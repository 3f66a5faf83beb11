-- The cleaned rows that each customer load scores.
-- uses: customer_records, deliveries
WITH ranked AS (
    SELECT DISTINCT ON (customer_id, now) r.*, load.extracted_at AS now
    FROM customer_records r
    JOIN deliveries own ON own.table_name = 'crm_customers' AND own.extracted_at = r.extracted_at
    JOIN deliveries load ON load.table_name = own.table_name AND load.extracted_at >= r.extracted_at
    WHERE updated_at > own.watermark_at
    ORDER BY updated_at DESC, record_no DESC
)
SELECT * EXCLUDE (extracted_at) REPLACE (
    coalesce(company_name, 'N/A') AS company_name,
    CASE WHEN trim(gender, ' ') IN ('m', 'M') THEN 'Male' WHEN trim(gender, ' ') IN ('f', 'F') THEN 'Female'
        ELSE coalesce(trim(gender, ' '), 'N/A') END AS gender,
    if(regexp_matches(email, '@.*\.', 's'), email, NULL) AS email,
    if(upper(phone_number) <> 'UNKNOWN', upper(phone_number), 'N/A') AS phone_number,
    coalesce(address_line_1, 'N/A') AS address_line_1,
    nullif(trim(zip_code, ' '), '') AS zip_code,
    coalesce(trunc(customer_since), year(onboard_date))::INT AS customer_since,
    coalesce(trim(preferred_language, ' '), 'N/A') AS preferred_language,
    trunc(credit_score)::INT AS credit_score,
    created_at::DATE AS created_at,
    if(updated_at <= now, updated_at::DATE, NULL) AS updated_at)
FROM ranked WHERE extracted_at = now
