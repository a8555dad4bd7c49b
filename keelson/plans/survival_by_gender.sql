-- Full-grid contingency table of Survived against Gender.
WITH v AS (SELECT DISTINCT Survived FROM passengers), g AS (SELECT DISTINCT Gender FROM passengers),
     c AS (SELECT Survived, Gender, count(*) AS n FROM passengers GROUP BY ALL)
SELECT v.Survived, g.Gender, coalesce(c.n, 0) AS n
FROM v CROSS JOIN g LEFT JOIN c ON v.Survived IS NOT DISTINCT FROM c.Survived AND g.Gender IS NOT DISTINCT FROM c.Gender
