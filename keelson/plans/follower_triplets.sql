-- Every edge with the name and age of both endpoints.
WITH v AS (SELECT id, name, age FROM people UNION ALL SELECT e.id, 'NA', 0 FROM (SELECT src AS id FROM follows UNION SELECT dst FROM follows) e WHERE e.id NOT IN (SELECT id FROM people))
SELECT f.src, f.dst, f.attr, s.name AS src_name, s.age AS src_age, d.name AS dst_name, d.age AS dst_age
FROM follows f JOIN v s ON f.src = s.id JOIN v d ON f.dst = d.id
