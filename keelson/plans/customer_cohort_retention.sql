WITH months AS (
  SELECT DISTINCT CustomerID, CAST(date_trunc('month', try_cast(left(OrderDate, 10) AS DATE)) AS DATE) AS m
  FROM order_headers
  WHERE CustomerID IS NOT NULL AND regexp_matches(OrderDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_cast(left(OrderDate, 10) AS DATE) IS NOT NULL
), firsts AS (SELECT CustomerID, min(m) AS cohort FROM months GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS n FROM firsts GROUP BY 1)
SELECT cohort, CAST(date_diff('month', cohort, m) AS INTEGER) AS months_since, count(*) AS n_customers,
       count(*) / any_value(n) AS share
FROM months JOIN firsts USING (CustomerID) JOIN sizes USING (cohort) GROUP BY 1, 2
