-- The branch dimension without its surrogate keys.
-- uses: branch_dimension_writes
SELECT DISTINCT ON (branch_id) * EXCLUDE (now) FROM branch_dimension_writes ORDER BY now DESC
