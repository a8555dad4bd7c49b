-- In- and out-degree of every vertex with an edge.
WITH i AS (SELECT dst AS id, count(*) AS n FROM follows GROUP BY dst),
     o AS (SELECT src AS id, count(*) AS n FROM follows GROUP BY src)
SELECT coalesce(i.id, o.id) AS id, coalesce(i.n, 0) AS in_degree, coalesce(o.n, 0) AS out_degree
FROM i FULL OUTER JOIN o ON i.id = o.id
