-- skill_subtree_interviews: interviews per skill at creation, directly and over its subtree.
WITH RECURSIVE s AS (SELECT id, parent_id FROM {{dim_primary_skill}} x),
w(node, cur, visited) AS (
  SELECT id, id, [id] FROM s WHERE id IS NOT NULL
  UNION ALL
  SELECT w.node, s2.id, list_append(w.visited, s2.id)
  FROM w JOIN s s1 ON s1.id = w.cur JOIN s s2 ON s2.id = s1.parent_id
  WHERE NOT list_contains(w.visited, s2.id)
),
i AS (
  SELECT f.id, c.primary_skill_id AS skill FROM {{fct_interview}} f JOIN {{dim_candidate}} c ON c._offset = f.candidate_offset
  WHERE f.id IS NOT NULL
),
d AS (SELECT skill, count(*) AS n FROM i GROUP BY 1),
t AS (SELECT w.cur, count(DISTINCT i.id) AS n FROM w JOIN i ON i.skill = w.node GROUP BY 1)
SELECT s.id, CAST(coalesce(d.n, 0) AS BIGINT) AS direct_interviews, CAST(coalesce(t.n, 0) AS BIGINT) AS subtree_interviews
FROM s LEFT JOIN d ON d.skill = s.id LEFT JOIN t ON t.cur = s.id
