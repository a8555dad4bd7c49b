"""Order reports against their plain-SQL statements, plus edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row

from keelson.plans import orders

ORDERED = {"orders_per_customer", "orders_per_country", "avg_order_per_customer",
           "avg_order_per_customer_year", "top_products_by_revenue"}

CASES = [
    ("line_net_price_report", "order_net_lines"),
    ("order_totals", "order_totals"),
    ("order_facts", "order_facts"),
    ("order_date_parts", "order_date_parts"),
    ("orders_per_customer", "orders_per_customer"),
    ("orders_per_country", "orders_per_country"),
    ("orders_per_customer_year", "orders_per_customer_year"),
    ("revenue_per_month", "revenue_per_month"),
    ("avg_order_per_customer_year", "avg_order_per_customer_year"),
    ("avg_order_per_customer", "avg_order_per_customer"),
    ("country_revenue_per_year", "country_revenue_per_year"),
    ("top_products_by_revenue", "top_products_by_revenue"),
    ("unmatched_orders_audit", "unmatched_orders_audit"),
]


def test_dates_parse_only_iso_forms(spark):
    headers = spark.createDataFrame(
        [(1, "2023-07-02"), (2, "2023-07-02 14:05:00"), (3, "7/2/23"), (4, None), (5, "2023-02-30")],
        "OrderID long, OrderDate string")
    got = {r.OrderID: (r.Date, r.Month, r.Year) for r in orders.order_date_parts_of(headers).collect()}
    day = dt.date(2023, 7, 2)
    assert got[1] == (day, 7, 2023)
    assert got[2] == (day, 7, 2023)
    assert got[3] == (None, None, None)
    assert got[4] == (None, None, None)
    assert got[5] == (None, None, None)


def test_orders_without_lines_count_before_the_join_only(spark):
    headers = spark.createDataFrame(
        [Row(OrderID=1, CustomerID="A", OrderDate="2021-01-01", ShipCountry="X"),
         Row(OrderID=2, CustomerID="A", OrderDate="2021-01-02", ShipCountry="X"),
         Row(OrderID=2, CustomerID="A", OrderDate="2021-01-02", ShipCountry="X")])
    details = spark.createDataFrame(
        [Row(OrderID=2, ProductID=1, UnitPrice=10.0, Qty=2, Discount=0.5),
         Row(OrderID=2, ProductID=1, UnitPrice=None, Qty=2, Discount=0.5),
         Row(OrderID=9, ProductID=1, UnitPrice=1.0, Qty=1, Discount=0.0)],
        "OrderID long, ProductID long, UnitPrice double, Qty int, Discount double")
    assert orders.orders_per_customer_of(headers).collect()[0]["count"] == 3
    facts = orders.order_facts_of(headers, details)
    assert facts.count() == 2
    assert {r.Total for r in facts.collect()} == {10.0}
    per_year = orders.orders_per_customer_year_of(facts).collect()
    assert [(r.CustomerID, r.Year, r["count"]) for r in per_year] == [("A", 2021, 2)]
    audit = orders.unmatched_orders_audit_of(headers, details).first().asDict()
    assert audit == {"n_header_rows": 3, "n_orders": 2, "n_repeated_header_rows": 1,
                     "n_orders_without_lines": 1, "n_line_rows": 3, "n_orphan_lines": 1}


def test_approximate_distinct_customers_within_bounds(spark, data_root):
    folder = f"{data_root}/sf0.01"
    df = orders.approx_customers_per_country(spark, folder)
    from tests.compare import duckdb_rows
    _, exact = duckdb_rows(folder, "SELECT ShipCountry, count(DISTINCT CustomerID) FROM order_headers GROUP BY 1")
    exact = dict(exact)
    got = {r.ShipCountry: r.n_customers for r in df.collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n < 100:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.05 * n


def test_approximate_median_rank_within_one_percent(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = orders.approx_median_order_total_per_year(spark, folder).collect()
    facts = orders.order_facts(spark, folder).where("Total IS NOT NULL")
    for r in got:
        year_rows = facts.where(f"Year = {r.Year}" if r.Year is not None else "Year IS NULL")
        totals = sorted(x.Total for x in year_rows.select("Total").collect())
        assert len(totals) == r.n_orders
        lo = sum(1 for t in totals if t < r.median_total)
        hi = sum(1 for t in totals if t <= r.median_total)
        middle = (len(totals) - 1) / 2
        assert lo - 0.01 * len(totals) - 1 <= middle <= hi + 0.01 * len(totals)
