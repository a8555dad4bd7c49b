-- Pearson correlation of hp and weight over all rows, a missing value counted as 0.
WITH z AS (SELECT coalesce(hp, 0)::DOUBLE AS x, coalesce(weight, 0)::DOUBLE AS y FROM car_mileage)
SELECT CASE WHEN var_samp(x) > 0 AND var_samp(y) > 0
            THEN greatest(-1.0, least(1.0, covar_samp(x, y) / sqrt(var_samp(x) * var_samp(y)))) END AS correlation
FROM z
