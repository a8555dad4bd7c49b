-- Greatest age among the vertices each vertex follows.
WITH v AS (SELECT id, name, age FROM people UNION ALL SELECT e.id, 'NA', 0 FROM (SELECT src AS id FROM follows UNION SELECT dst FROM follows) e WHERE e.id NOT IN (SELECT id FROM people))
SELECT f.src AS id, max(d.age) AS max_followee_age FROM follows f JOIN v d ON f.dst = d.id GROUP BY f.src
