-- Full-grid contingency table of automatic against NoOfSpeed.
WITH a AS (SELECT DISTINCT automatic FROM car_mileage), s AS (SELECT DISTINCT NoOfSpeed FROM car_mileage),
     c AS (SELECT automatic, NoOfSpeed, count(*) AS n FROM car_mileage GROUP BY ALL)
SELECT a.automatic, s.NoOfSpeed, coalesce(c.n, 0) AS n
FROM a CROSS JOIN s LEFT JOIN c ON a.automatic IS NOT DISTINCT FROM c.automatic AND s.NoOfSpeed IS NOT DISTINCT FROM c.NoOfSpeed
