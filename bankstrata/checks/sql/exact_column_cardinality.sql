-- The true figures that the cardinality estimates approximate.
-- uses: all_cells
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(value_text) AS null_count,
    count(DISTINCT value_text) AS distinct_values
FROM all_cells GROUP BY ALL
