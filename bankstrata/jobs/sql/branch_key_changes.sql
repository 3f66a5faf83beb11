-- Each time that reconciliation changes a branch key: once the branch exists, unless the spell is over by then.
-- uses: branch_memberships, silver_cbs_branches
SELECT dimension, entity_id, m._created_at, branch_id, greatest(since, b._created_at) AS resolved_at
FROM branch_memberships m JOIN silver_cbs_branches b USING (branch_id)
WHERE b._created_at < coalesce(until, 'infinity')
QUALIFY branch_id IS DISTINCT FROM lag(branch_id) OVER (PARTITION BY dimension, entity_id, m._created_at ORDER BY since)
