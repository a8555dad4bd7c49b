-- Size of every weak component, largest first.
WITH RECURSIVE v AS (SELECT id, name, age FROM people UNION ALL SELECT e.id, 'NA', 0 FROM (SELECT src AS id FROM follows UNION SELECT dst FROM follows) e WHERE e.id NOT IN (SELECT id FROM people)),
e AS (SELECT src AS a, dst AS b FROM follows UNION SELECT dst, src FROM follows),
cc(id, component) USING KEY (id) AS (
  SELECT id, id FROM v
  UNION
  SELECT x.id, x.component FROM (
    SELECT e.b AS id, min(c.component) AS component FROM recurring.cc c JOIN e ON c.id = e.a GROUP BY e.b) x
  JOIN recurring.cc o ON o.id = x.id WHERE x.component < o.component
)
SELECT component, count(*) AS size FROM cc GROUP BY component ORDER BY size DESC, component
