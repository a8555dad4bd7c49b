-- Number of vertices and of edges of the follower graph.
WITH v AS (SELECT id, name, age FROM people UNION ALL SELECT e.id, 'NA', 0 FROM (SELECT src AS id FROM follows UNION SELECT dst FROM follows) e WHERE e.id NOT IN (SELECT id FROM people))
SELECT (SELECT count(*) FROM v) AS n_vertices, (SELECT count(*) FROM follows) AS n_edges
