-- Mean order total per customer, highest first.
WITH facts AS (
WITH totals AS (
  SELECT OrderID, sum(UnitPrice * Qty - UnitPrice * Qty * Discount) AS Total
  FROM order_details GROUP BY OrderID
), dated AS (
  SELECT h.OrderID, h.CustomerID, h.OrderDate, h.ShipCountry, t.Total,
         try_strptime(nullif(regexp_extract(h.OrderDate,
           '^(\d{4}-\d{2}-\d{2})(?:[ T]\d{1,2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)?$', 1), ''), '%Y-%m-%d')::DATE AS Date
  FROM order_headers h JOIN totals t ON h.OrderID = t.OrderID
)
SELECT OrderID, CustomerID, OrderDate, ShipCountry, Total, Date,
       CAST(month(Date) AS INTEGER) AS Month, CAST(year(Date) AS INTEGER) AS Year
FROM dated
)
SELECT CustomerID, avg(Total) AS avg_total FROM facts GROUP BY CustomerID
ORDER BY avg_total DESC NULLS LAST, CustomerID NULLS FIRST
