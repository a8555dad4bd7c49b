-- Passengers per Gender as stored.
SELECT Gender, count(*) AS count FROM passengers GROUP BY Gender
