-- Staff whose State is exactly WA.
SELECT * FROM staff WHERE State = 'WA'
