WITH totals AS (
  SELECT OrderID, sum(UnitPrice * Qty - UnitPrice * Qty * Discount) AS total FROM order_details GROUP BY OrderID
), months AS (
  SELECT ShipCountry, CAST(year(d) AS INTEGER) AS Year, CAST(month(d) AS INTEGER) AS Month,
         count(*) AS n_orders, sum(total) AS revenue
  FROM (SELECT *, try_cast(left(OrderDate, 10) AS DATE) AS d FROM order_headers
        WHERE regexp_matches(OrderDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}'))
  JOIN totals USING (OrderID) WHERE d IS NOT NULL GROUP BY ALL
)
SELECT m.ShipCountry, m.Year, m.Month, m.n_orders, m.revenue,
       m.n_orders - p.n_orders AS orders_change, m.revenue - p.revenue AS revenue_change
FROM months m LEFT JOIN months p
  ON m.ShipCountry IS NOT DISTINCT FROM p.ShipCountry AND m.Year * 12 + m.Month = p.Year * 12 + p.Month + 1
