-- Mean mpg, torque, hp and weight per transmission type.
SELECT automatic, avg(mpg) AS avg_mpg, avg(torque) AS avg_torque, avg(hp) AS avg_hp, avg(weight) AS avg_weight
FROM car_mileage GROUP BY automatic
