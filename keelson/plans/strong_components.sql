-- Smallest id among the vertices mutually reachable with each vertex, from the reachability closure.
WITH RECURSIVE v AS (SELECT id, name, age FROM people UNION ALL SELECT e.id, 'NA', 0 FROM (SELECT src AS id FROM follows UNION SELECT dst FROM follows) e WHERE e.id NOT IN (SELECT id FROM people)),
e AS (SELECT DISTINCT src, dst FROM follows WHERE src <> dst),
r(a, b) AS (SELECT id, id FROM v UNION SELECT r.a, e.dst FROM r JOIN e ON r.b = e.src)
SELECT f.a AS id, min(f.b) AS component FROM r f JOIN r g ON f.a = g.b AND f.b = g.a GROUP BY f.a
