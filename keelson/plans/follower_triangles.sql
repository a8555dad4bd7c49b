-- Triangles through every vertex, direction, repeats and self-loops ignored.
WITH v AS (SELECT id, name, age FROM people UNION ALL SELECT e.id, 'NA', 0 FROM (SELECT src AS id FROM follows UNION SELECT dst FROM follows) e WHERE e.id NOT IN (SELECT id FROM people)),
l AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM follows WHERE src <> dst),
t AS (SELECT x.a, x.b, y.b AS c FROM l x JOIN l y ON x.b = y.a JOIN l z ON z.a = x.a AND z.b = y.b),
k AS (SELECT id, count(*) AS n FROM (SELECT a AS id FROM t UNION ALL SELECT b FROM t UNION ALL SELECT c FROM t) GROUP BY id)
SELECT v.id, coalesce(k.n, 0) AS triangles FROM v LEFT JOIN k ON v.id = k.id
