-- Orders taken per employee with full name, most first; employees without orders are absent.
SELECT count(*) AS num_orders, e.EmployeeID AS employee, e.FirstName || ' ' || e.LastName AS name
FROM staff e, order_headers o
WHERE e.EmployeeID = o.EmployeeID
GROUP BY e.EmployeeID, e.FirstName, e.LastName
ORDER BY num_orders DESC, employee
