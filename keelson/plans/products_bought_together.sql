WITH baskets AS (SELECT DISTINCT OrderID, ProductID FROM order_details),
sizes AS (SELECT ProductID, count(*) AS n FROM baskets GROUP BY 1),
pairs AS (
  SELECT a.ProductID AS product_a, b.ProductID AS product_b, count(*) AS n_orders
  FROM baskets a JOIN baskets b ON a.OrderID = b.OrderID AND a.ProductID < b.ProductID GROUP BY 1, 2
)
SELECT product_a, product_b, n_orders, n_orders / x.n AS confidence_ab, n_orders / y.n AS confidence_ba,
       n_orders::DOUBLE * (SELECT count(DISTINCT OrderID) FROM baskets) / (x.n::DOUBLE * y.n) AS lift
FROM pairs JOIN sizes x ON x.ProductID = product_a JOIN sizes y ON y.ProductID = product_b
