-- Edges whose two endpoints are older than 21.
WITH v AS (SELECT id, name, age FROM people UNION ALL SELECT e.id, 'NA', 0 FROM (SELECT src AS id FROM follows UNION SELECT dst FROM follows) e WHERE e.id NOT IN (SELECT id FROM people))
SELECT f.src, f.dst, f.attr FROM follows f
WHERE f.src IN (SELECT id FROM v WHERE age > 21) AND f.dst IN (SELECT id FROM v WHERE age > 21)
