-- Sample covariance of hp and weight over all rows, a missing value counted as 0.
SELECT covar_samp(coalesce(hp, 0)::DOUBLE, coalesce(weight, 0)::DOUBLE) AS covariance FROM car_mileage
