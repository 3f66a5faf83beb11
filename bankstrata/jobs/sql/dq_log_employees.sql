-- How each employee load scored.
-- uses: quality_scores
SELECT * EXCLUDE (table_name) FROM quality_scores WHERE table_name = 'hrms_employees'
