-- Outgoing edges per id.
SELECT src AS id, count(*) AS out_degree FROM follows GROUP BY src
