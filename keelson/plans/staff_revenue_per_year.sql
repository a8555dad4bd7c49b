-- Orders taken and revenue per employee and year.
WITH totals AS (
  SELECT OrderID, sum(UnitPrice * Qty - UnitPrice * Qty * Discount) AS Total
  FROM order_details GROUP BY OrderID
), facts AS (
  SELECT h.EmployeeID, t.Total,
         CAST(year(try_strptime(nullif(regexp_extract(h.OrderDate,
           '^(\d{4}-\d{2}-\d{2})(?:[ T]\d{1,2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)?$', 1), ''), '%Y-%m-%d')) AS INTEGER) AS Year
  FROM order_headers h JOIN totals t ON h.OrderID = t.OrderID
)
SELECT s.EmployeeID, f.Year, s.FirstName || ' ' || s.LastName AS name, count(*) AS n_orders, sum(f.Total) AS revenue
FROM facts f JOIN staff s ON f.EmployeeID = s.EmployeeID
GROUP BY s.EmployeeID, f.Year, s.FirstName, s.LastName
