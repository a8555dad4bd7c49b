WITH ratings AS (
  SELECT CAST(split_part(value, '::', 1) AS INTEGER) AS u, CAST(split_part(value, '::', 2) AS INTEGER) AS m,
         CAST(split_part(value, '::', 3) AS DOUBLE) AS r FROM rating_lines
), users AS (
  SELECT DISTINCT CAST(split_part(value, '::', 1) AS INTEGER) AS u, split_part(value, '::', 2) AS gender,
         CAST(split_part(value, '::', 3) AS INTEGER) AS age_group FROM user_lines
), films AS (
  SELECT DISTINCT CAST(split_part(value, '::', 1) AS INTEGER) AS m,
         unnest(string_split(split_part(value, '::', 3), '|')) AS genre FROM movie_lines
)
SELECT genre, gender, age_group, count(*) AS n_ratings, count(DISTINCT u) AS n_users, avg(r) AS avg_rating
FROM ratings JOIN users USING (u) JOIN films USING (m) GROUP BY ALL
