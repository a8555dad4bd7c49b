-- Orders per customer, with or without lines, most first.
SELECT CustomerID, count(*) AS count FROM order_headers
GROUP BY CustomerID ORDER BY count DESC, CustomerID NULLS FIRST
