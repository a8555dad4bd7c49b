-- Full name of every employee; null when either part is null.
SELECT EmployeeID, FirstName || ' ' || LastName AS name FROM staff
