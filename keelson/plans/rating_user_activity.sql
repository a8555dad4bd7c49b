SELECT CAST(split_part(value, '::', 1) AS INTEGER) AS user, count(*) AS n_ratings,
       min(CAST(split_part(value, '::', 4) AS BIGINT)) AS first_ts, max(CAST(split_part(value, '::', 4) AS BIGINT)) AS last_ts
FROM rating_lines GROUP BY 1 ORDER BY n_ratings DESC, user
