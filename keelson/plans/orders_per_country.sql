-- Orders per shipping country as stored, most first.
SELECT ShipCountry, count(*) AS count FROM order_headers
GROUP BY ShipCountry ORDER BY count DESC, ShipCountry NULLS FIRST
