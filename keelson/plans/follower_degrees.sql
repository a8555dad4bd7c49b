-- In plus out edges per id; a self-loop counts twice.
SELECT id, count(*) AS degree FROM (SELECT src AS id FROM follows UNION ALL SELECT dst FROM follows) GROUP BY id
