-- How each branch load scored.
-- uses: quality_scores
SELECT * EXCLUDE (table_name) FROM quality_scores WHERE table_name = 'cbs_branches'
