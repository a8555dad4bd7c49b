-- Rating count and mean per catalogue movie.
WITH r AS (
  SELECT CAST(split_part(value, '::', 2) AS INTEGER) AS product, CAST(split_part(value, '::', 3) AS DOUBLE) AS rating
  FROM rating_lines
), m AS (
  SELECT CAST(split_part(value, '::', 1) AS INTEGER) AS movie_id,
         regexp_extract(split_part(value, '::', 2), '^(.*) \((\d{4})\)$', 1) AS title,
         CAST(regexp_extract(split_part(value, '::', 2), '^(.*) \((\d{4})\)$', 2) AS INTEGER) AS year
  FROM movie_lines
), a AS (SELECT product, count(*) AS n, avg(rating) AS avg_rating FROM r GROUP BY product)
SELECT m.movie_id, m.title, m.year, coalesce(a.n, 0) AS n_ratings, a.avg_rating
FROM m LEFT JOIN a ON m.movie_id = a.product
