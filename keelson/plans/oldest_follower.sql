-- Greatest age among each vertex's followers.
WITH v AS (SELECT id, name, age FROM people UNION ALL SELECT e.id, 'NA', 0 FROM (SELECT src AS id FROM follows UNION SELECT dst FROM follows) e WHERE e.id NOT IN (SELECT id FROM people))
SELECT f.dst AS id, max(s.age) AS max_follower_age FROM follows f JOIN v s ON f.src = s.id GROUP BY f.dst
