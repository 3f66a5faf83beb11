-- How damaged each posting file is.
-- uses: posting_lines
SELECT file_name, count(*) FILTER (line_no <> 1) AS data_lines, count(*) FILTER (is_bad) AS bad_lines,
    min(line_no) FILTER (is_bad) AS first_bad_line, bad_lines > 10 AS refused
FROM posting_lines GROUP BY file_name
