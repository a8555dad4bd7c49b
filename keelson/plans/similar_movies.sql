WITH lines AS (
    SELECT CAST(split_part(value, '::', 1) AS INTEGER) AS "user", CAST(split_part(value, '::', 2) AS INTEGER) AS product,
           CAST(split_part(value, '::', 3) AS DOUBLE) AS rating, CAST(split_part(value, '::', 4) AS BIGINT) AS ts FROM rating_lines),
rated AS (SELECT "user", product, arg_max(rating, (ts, rating)) AS rating FROM lines GROUP BY ALL),
deviations AS (SELECT "user", product, rating - avg(rating) OVER (PARTITION BY "user") AS d FROM rated),
norms AS (SELECT product, sqrt(sum(d * d)) AS norm FROM deviations GROUP BY product),
pairs AS (
    SELECT a.product, b.product AS "similar", sum(a.d * b.d) AS dot, count(*) AS n_common
    FROM deviations a JOIN deviations b ON a."user" = b."user" AND a.product <> b.product GROUP BY ALL),
scored AS (
    SELECT p.product, p."similar", n_common,
           CASE WHEN n.norm * m.norm > 0 THEN round(dot / (n.norm * m.norm) * n_common / (n_common + 10), 6) END AS similarity
    FROM pairs p JOIN norms n ON n.product = p.product JOIN norms m ON m.product = p."similar")
SELECT product, CAST(position AS INTEGER) AS position, "similar", similarity, n_common
FROM (SELECT *, row_number() OVER (PARTITION BY product ORDER BY similarity DESC, "similar") AS position FROM scored WHERE similarity > 0)
WHERE position <= 10
