-- Audit of the order join.
SELECT
  (SELECT count(*) FROM order_headers) AS n_header_rows,
  (SELECT count(DISTINCT OrderID) FROM order_headers) AS n_orders,
  (SELECT count(*) - count(DISTINCT OrderID) FROM order_headers) AS n_repeated_header_rows,
  (SELECT count(DISTINCT OrderID) FROM order_headers h
    WHERE NOT EXISTS (SELECT 1 FROM order_details d WHERE d.OrderID = h.OrderID)) AS n_orders_without_lines,
  (SELECT count(*) FROM order_details) AS n_line_rows,
  (SELECT count(*) FROM order_details d
    WHERE NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.OrderID = d.OrderID)) AS n_orphan_lines
