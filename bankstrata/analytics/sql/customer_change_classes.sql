-- What changed between each customer's successive records.
WITH records AS (
    SELECT DISTINCT * REPLACE (trim(customer_id, ' ') AS customer_id) FROM crm_customers
    WHERE trim(customer_id, ' ') <> '' AND updated_at IS NOT NULL
),
layout AS (
    SELECT DISTINCT column_name, ordinal_position,
        CASE data_type WHEN 'VARCHAR' THEN '' WHEN 'BOOLEAN' THEN 'false' WHEN 'DATE' THEN '1900-01-01'
            WHEN 'TIMESTAMP' THEN '1900-01-01 00:00:00' ELSE '0.' || repeat('0', numeric_scale) END AS stand_in,
        CASE WHEN column_name IN ('first_name', 'last_name', 'email', 'phone_number', 'preferred_language') THEN 'type1'
            WHEN column_name IN ('national_id', 'onboard_date', 'onboarding_branch_id', 'customer_since', 'created_at')
            THEN 'untracked' ELSE 'type2' END AS kind
    FROM information_schema.columns WHERE table_name = 'crm_customers'
),
cells AS (
    UNPIVOT (
        SELECT record_no, customer_id, updated_at,
            [COLUMNS(* EXCLUDE (record_no, customer_id, updated_at, extracted_at))::VARCHAR]
        FROM records
    ) ON COLUMNS(* EXCLUDE (record_no, customer_id, updated_at)) INTO NAME column_name VALUE cell
),
compared AS (
    SELECT *, coalesce(cell[1], stand_in) AS content,
        content <> lag(content) OVER (PARTITION BY customer_id, column_name ORDER BY updated_at, record_no) AS changed
    FROM cells JOIN layout USING (column_name)
)
SELECT record_no, customer_id, updated_at,
    coalesce(string_agg(column_name, ',' ORDER BY ordinal_position) FILTER (changed), '') AS changed_columns,
    CASE WHEN bool_or(changed AND kind = 'type1') AND bool_or(changed AND kind = 'type2') THEN 'both'
        ELSE coalesce(min(kind) FILTER (changed), 'none') END AS change_class
FROM compared WHERE changed IS NOT NULL GROUP BY record_no, customer_id, updated_at
