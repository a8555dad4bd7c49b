-- Typed user, product and rating of every rating line.
SELECT CAST(split_part(value, '::', 1) AS INTEGER) AS "user", CAST(split_part(value, '::', 2) AS INTEGER) AS product,
       CAST(split_part(value, '::', 3) AS DOUBLE) AS rating
FROM rating_lines
