-- The mileage sheet as stored.
SELECT * FROM car_mileage
