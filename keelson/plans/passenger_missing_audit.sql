-- Passenger rows before and after dropping gaps in the seven analysed columns.
WITH c AS (
  SELECT count(*) AS n_before,
         count(*) FILTER (WHERE Pclass IS NOT NULL AND Survived IS NOT NULL AND Gender IS NOT NULL
                          AND Age IS NOT NULL AND NOT isnan(Age) AND SibSp IS NOT NULL AND Parch IS NOT NULL
                          AND Fare IS NOT NULL AND NOT isnan(Fare)) AS n_after
  FROM passengers)
SELECT n_before, n_after, n_before - n_after AS n_dropped FROM c
