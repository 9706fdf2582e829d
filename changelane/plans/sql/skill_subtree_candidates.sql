-- skill_subtree_candidates: current candidates per skill, directly and over its subtree.
WITH RECURSIVE s AS (SELECT id, parent_id FROM {{dim_primary_skill}} x WHERE id IS NOT NULL),
w(node, cur, visited) AS (
  SELECT id, id, [id] FROM s
  UNION ALL
  SELECT w.node, s2.id, list_append(w.visited, s2.id)
  FROM w JOIN s s1 ON s1.id = w.cur JOIN s s2 ON s2.id = s1.parent_id
  WHERE NOT list_contains(w.visited, s2.id)
),
c AS (SELECT id AS cand, primary_skill_id FROM {{latest_stg_candidate}} x WHERE id IS NOT NULL)
SELECT s.id,
  CAST((SELECT count(*) FROM c WHERE c.primary_skill_id = s.id) AS BIGINT) AS direct_candidates,
  CAST((SELECT count(DISTINCT c.cand) FROM w JOIN c ON c.primary_skill_id = w.node WHERE w.cur = s.id) AS BIGINT) AS subtree_candidates
FROM s
