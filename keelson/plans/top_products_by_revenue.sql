-- The ten products with the highest net revenue.
WITH p AS (
  SELECT ProductID, sum(UnitPrice * Qty - UnitPrice * Qty * Discount) AS revenue, count(*) AS n_lines
  FROM order_details GROUP BY ProductID
)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, ProductID) AS INTEGER) AS position,
       ProductID, revenue, n_lines
FROM p ORDER BY position LIMIT 10
