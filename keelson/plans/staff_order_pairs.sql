-- Each order paired with the employee who took it.
SELECT s.EmployeeID, s.FirstName, s.LastName, o.OrderID, o.OrderDate
FROM staff s JOIN order_headers o ON s.EmployeeID = o.EmployeeID
