-- The rows that each load inserts into or replaces in the silver branches.
-- uses: branch_records
WITH staged AS (
    SELECT DISTINCT ON (branch_id, extracted_at) * EXCLUDE (extracted_at) REPLACE (
        if(regexp_full_match(zip_code, ' *[0-9]{1,9} *'), try_cast(zip_code AS INT), NULL) AS zip_code),
        extracted_at AS now
    FROM branch_records WHERE starts_with(branch_id, 'BRN') ORDER BY record_no DESC
)
SELECT * EXCLUDE (content) FROM (
    SELECT *, [
        coalesce(branch_name, ''), coalesce(branch_type, ''), coalesce(address_line_1, ''), coalesce(city, ''),
        coalesce(state, ''), coalesce(zip_code::VARCHAR, '0'), coalesce(country, ''), coalesce(phone_number, ''),
        coalesce(email, ''), coalesce(opened_date::VARCHAR, '1900-01-01'), coalesce(is_active::VARCHAR, 'false'),
        coalesce(region, ''), coalesce(manager_employee_id, '')] AS content
    FROM staged
)
QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY branch_id ORDER BY now)
