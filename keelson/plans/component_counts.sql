-- Number of weak and of strong components.
WITH RECURSIVE v AS (SELECT id, name, age FROM people UNION ALL SELECT e.id, 'NA', 0 FROM (SELECT src AS id FROM follows UNION SELECT dst FROM follows) e WHERE e.id NOT IN (SELECT id FROM people)),
ue AS (SELECT src AS a, dst AS b FROM follows UNION SELECT dst, src FROM follows),
cc(id, component) USING KEY (id) AS (
  SELECT id, id FROM v
  UNION
  SELECT x.id, x.component FROM (
    SELECT ue.b AS id, min(c.component) AS component FROM recurring.cc c JOIN ue ON c.id = ue.a GROUP BY ue.b) x
  JOIN recurring.cc o ON o.id = x.id WHERE x.component < o.component
),
e AS (SELECT DISTINCT src, dst FROM follows WHERE src <> dst),
r(a, b) AS (SELECT id, id FROM v UNION SELECT r.a, e.dst FROM r JOIN e ON r.b = e.src),
scc AS (SELECT f.a AS id, min(f.b) AS component FROM r f JOIN r g ON f.a = g.b AND f.b = g.a GROUP BY f.a)
SELECT (SELECT count(DISTINCT component) FROM cc) AS n_weak, (SELECT count(DISTINCT component) FROM scc) AS n_strong
