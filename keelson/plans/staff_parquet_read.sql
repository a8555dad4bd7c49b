-- The staff table as stored.
SELECT * FROM staff
