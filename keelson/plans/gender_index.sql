-- Frequency index of Gender: 0 for the most frequent, ties by value.
SELECT Gender, count(*) AS count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, Gender) - 1 AS DOUBLE) AS GenderCat
FROM passengers WHERE Gender IS NOT NULL GROUP BY Gender
