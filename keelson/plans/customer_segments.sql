WITH totals AS (
    SELECT OrderID, sum(UnitPrice * Qty - UnitPrice * Qty * Discount) AS total FROM order_details GROUP BY OrderID),
orders AS (
    SELECT CustomerID, OrderID,
           max(CASE WHEN regexp_matches(OrderDate, '^\d{4}-\d{2}-\d{2}([ T]\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?$')
                    THEN try_cast(substr(OrderDate, 1, 10) AS DATE) END) AS day
    FROM order_headers WHERE CustomerID IS NOT NULL GROUP BY CustomerID, OrderID),
customers AS (
    SELECT CustomerID, max(day) AS last_order, count(*) AS n_orders, round(coalesce(sum(total), 0), 4) AS revenue
    FROM orders LEFT JOIN totals USING (OrderID) GROUP BY CustomerID)
SELECT CustomerID, last_order, n_orders, revenue,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY last_order NULLS FIRST) - 1) / count(*) OVER ()) AS INTEGER) AS recency,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY n_orders) - 1) / count(*) OVER ()) AS INTEGER) AS frequency,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY revenue) - 1) / count(*) OVER ()) AS INTEGER) AS money
FROM customers
