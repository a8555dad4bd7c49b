-- Net price of every order line.
SELECT OrderID, UnitPrice * Qty - UnitPrice * Qty * Discount AS OrderPrice
FROM order_details
