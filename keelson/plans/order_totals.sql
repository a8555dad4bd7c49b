-- Total net value per order id found in the lines.
SELECT OrderID, sum(UnitPrice * Qty - UnitPrice * Qty * Discount) AS Total
FROM order_details
GROUP BY OrderID
