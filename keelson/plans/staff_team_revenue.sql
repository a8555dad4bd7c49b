WITH RECURSIVE totals AS (
  SELECT OrderID, sum(UnitPrice * Qty - UnitPrice * Qty * Discount) AS total FROM order_details GROUP BY OrderID
), own AS (
  SELECT s.EmployeeID, coalesce(sum(t.total), 0) AS own_revenue
  FROM staff s LEFT JOIN order_headers o USING (EmployeeID) LEFT JOIN totals t USING (OrderID) GROUP BY 1
), chain(manager, member) AS (
  SELECT EmployeeID, EmployeeID FROM staff
  UNION
  SELECT s.ReportsTo, c.member FROM chain c JOIN staff s ON s.EmployeeID = c.manager
  WHERE s.ReportsTo IN (SELECT EmployeeID FROM staff)
), teams AS (
  SELECT c.manager AS EmployeeID, count(*) AS team_size, sum(o.own_revenue) AS team_revenue
  FROM chain c JOIN own o ON o.EmployeeID = c.member GROUP BY 1
)
SELECT EmployeeID, team_size, own_revenue, team_revenue FROM own JOIN teams USING (EmployeeID)
