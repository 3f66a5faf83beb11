-- Text values that exceed their column's width.
-- uses: all_cells
SELECT DISTINCT table_name, record_no, column_name, raw_id AS business_id,
    length(rtrim(value_text, ' '))::INT AS value_length,
    CASE WHEN column_name = 'email' THEN 250
        WHEN column_name IN ('address_line_1', 'branch_name') THEN 200
        WHEN column_name IN ('description', 'purpose_description', 'rejection_reason') THEN 500
        ELSE 50 END AS max_length
FROM all_cells WHERE is_text AND value_length > max_length
