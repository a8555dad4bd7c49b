-- Mileage rows with no null or NaN in any column.
SELECT * FROM car_mileage
WHERE mpg IS NOT NULL AND NOT isnan(mpg) AND displacement IS NOT NULL AND NOT isnan(displacement)
  AND hp IS NOT NULL AND torque IS NOT NULL AND CRatio IS NOT NULL AND NOT isnan(CRatio)
  AND RARatio IS NOT NULL AND NOT isnan(RARatio) AND CarbBarrells IS NOT NULL AND NoOfSpeed IS NOT NULL
  AND length IS NOT NULL AND NOT isnan(length) AND width IS NOT NULL AND NOT isnan(width)
  AND weight IS NOT NULL AND automatic IS NOT NULL
