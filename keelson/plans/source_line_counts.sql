-- Lines of the rating, user and movie files.
SELECT (SELECT count(*) FROM rating_lines) AS n_ratings, (SELECT count(*) FROM user_lines) AS n_users,
       (SELECT count(*) FROM movie_lines) AS n_movies
