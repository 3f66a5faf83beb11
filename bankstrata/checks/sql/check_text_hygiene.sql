-- Null, blank and padded values per delivery and text column.
-- uses: all_cells
SELECT table_name, extracted_at, column_name, count(*) AS rows_checked, count(*) - count(value_text) AS null_count,
    count(*) FILTER (trim(value_text, ' ') = '') AS blank_count,
    count(*) FILTER (trim(value_text, ' ') <> '' AND (value_text LIKE ' %' OR value_text LIKE '% ')) AS untrimmed_count
FROM all_cells WHERE is_text GROUP BY ALL
