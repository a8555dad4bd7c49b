-- Every followed vertex with its own age.
WITH v AS (SELECT id, name, age FROM people UNION ALL SELECT e.id, 'NA', 0 FROM (SELECT src AS id FROM follows UNION SELECT dst FROM follows) e WHERE e.id NOT IN (SELECT id FROM people))
SELECT v.id, v.age AS age_sent FROM v WHERE v.id IN (SELECT dst FROM follows)
