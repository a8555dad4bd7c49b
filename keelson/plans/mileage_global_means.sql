-- Whole-table means of mpg and torque.
SELECT avg(mpg) AS avg_mpg, avg(torque) AS avg_torque FROM car_mileage
