-- The branch that each customer version's and employee's key points to in the end.
-- uses: branch_key_changes
SELECT DISTINCT ON (dimension, entity_id, _created_at)
    dimension, entity_id, _created_at, m.branch_id, c.branch_id AS keyed_branch_id
FROM branch_memberships m LEFT JOIN branch_key_changes c USING (dimension, entity_id, _created_at)
ORDER BY since DESC, resolved_at DESC
