-- Ten-year age bracket, truncated toward zero; null for null or NaN ages.
SELECT PassengerId, Survived,
       CASE WHEN Age IS NULL OR isnan(Age) THEN NULL ELSE CAST(trunc(Age - fmod(Age, 10)) AS INTEGER) END AS AgeBracket
FROM passengers
