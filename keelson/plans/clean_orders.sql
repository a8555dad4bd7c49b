WITH typed AS (
  SELECT OrderID, nullif(trim(CustomerID, ' '), '') AS c, EmployeeID AS e, nullif(trim(ShipCountry, ' '), '') AS s,
         nullif(trim(OrderDate, ' '), '') AS t,
         CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}( +\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?')
              THEN try_cast(left(t, 10) AS DATE)
              WHEN regexp_full_match(t, '\d{1,2}/\d{1,2}/\d{2}')
              THEN try_cast(try_strptime(t[:-4] || '/20' || t[-2:], '%m/%d/%Y') AS DATE) END AS d
  FROM order_headers
)
SELECT OrderID, min(c) AS CustomerID, min(e) AS EmployeeID, min(d) AS OrderDate, min(s) AS ShipCountry
FROM typed GROUP BY OrderID
HAVING count(DISTINCT c) < 2 AND count(DISTINCT e) < 2 AND count(DISTINCT d) < 2 AND count(DISTINCT s) < 2
   AND count(t) = count(d)
