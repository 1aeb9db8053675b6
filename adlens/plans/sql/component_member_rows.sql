-- Every node row with the component it belongs to.
WITH RECURSIVE e AS (
  SELECT src AS a, dst AS b FROM graph_links UNION SELECT dst, src FROM graph_links
), v AS (
  SELECT id FROM graph_nodes UNION SELECT a FROM e
), lab(id, c) USING KEY (id) AS (
  SELECT id, id FROM v
  UNION
  SELECT e.b, min(l.c)
  FROM lab l JOIN e ON e.a = l.id JOIN recurring.lab r ON r.id = e.b
  GROUP BY e.b, r.c
  HAVING min(l.c) < r.c
)
SELECT l.c AS component, n.id, n.name, n.age
FROM graph_nodes n JOIN lab l ON l.id = n.id
