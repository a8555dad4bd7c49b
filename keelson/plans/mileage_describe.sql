-- Count, mean, sample stddev, min and max of four mileage columns.
SELECT 'mpg' AS column_name, count(mpg) AS n, avg(mpg::DOUBLE) AS mean, stddev_samp(mpg::DOUBLE) AS stddev,
       min(mpg)::DOUBLE AS min, max(mpg)::DOUBLE AS max FROM car_mileage
UNION ALL SELECT 'hp', count(hp), avg(hp::DOUBLE), stddev_samp(hp::DOUBLE), min(hp)::DOUBLE, max(hp)::DOUBLE FROM car_mileage
UNION ALL SELECT 'weight', count(weight), avg(weight::DOUBLE), stddev_samp(weight::DOUBLE), min(weight)::DOUBLE, max(weight)::DOUBLE FROM car_mileage
UNION ALL SELECT 'automatic', count(automatic), avg(automatic::DOUBLE), stddev_samp(automatic::DOUBLE), min(automatic)::DOUBLE, max(automatic)::DOUBLE FROM car_mileage
