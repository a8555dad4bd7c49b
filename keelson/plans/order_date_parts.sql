-- Parsed date, month and year of every order header.
WITH dated AS (
  SELECT OrderID, OrderDate,
         try_strptime(nullif(regexp_extract(OrderDate,
           '^(\d{4}-\d{2}-\d{2})(?:[ T]\d{1,2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)?$', 1), ''), '%Y-%m-%d')::DATE AS Date
  FROM order_headers
)
SELECT OrderID, OrderDate, Date, CAST(month(Date) AS INTEGER) AS Month, CAST(year(Date) AS INTEGER) AS Year
FROM dated
