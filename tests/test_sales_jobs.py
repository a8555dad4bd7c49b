"""Sales table, segments, forecast, audit, film likeness and follow steps: plain SQL, brute force and hand-worked rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from keelson.operators.graph_algorithms import ConvergenceError, steps_to
from keelson.plans import delivery_audit, follower

HEADERS = "OrderID long, CustomerID string, EmployeeID long, OrderDate string, ShipCountry string"
DETAILS = "OrderID long, ProductID long, UnitPrice double, Qty int, Discount double"


def test_audit_counts_gaps_values_and_broken_references(spark, data_root):
    a = spark.createDataFrame([(1, 0.0), (1, -0.0), (7, None), (None, 2.5)], "k long, `x y` double")
    b = spark.createDataFrame([(1,), (2,)], "id long")
    nothing = spark.createDataFrame([], "id long")
    got = delivery_audit.audit_of({"a": a, "b": b, "c": nothing}, {("a", "k"): ("b", "id"), ("b", "id"): ("c", "id"), ("c", "id"): ("b", "id")})
    assert sorted(map(tuple, got.collect())) == [("a", "k", 4, 1, 2, 1), ("a", "x y", 4, 1, 2, None), ("b", "id", 2, 0, 2, 2), ("c", "id", 0, 0, 0, 0)]
    found = {(r.source, r.column_name): r for r in delivery_audit.input_audit_job(spark, f"{data_root}/sf0.01").collect()}
    assert len(found) == 11 + 5 + 5 + 5 + 12 + 12 + 3 + 5 + 4 + 3 + 3 + 3
    assert found["rating_lines", "movie"].n_unmatched == 0 and found["order_details", "OrderID"].n_unmatched > 0


def test_steps_equal_a_search_from_each_target(spark):
    rng = random.Random(9)
    edges = [(rng.randint(0, 60), min(rng.randint(0, 60), rng.randint(0, 60))) for _ in range(110)] + [(i, i - 1) for i in range(101, 120)] + [(100, 3)]
    table = spark.createDataFrame(edges + edges[:9], "src long, dst long")
    got = {(r.id, r.target): r.steps for r in follower.steps_to_most_followed_of(table).collect()}
    arcs = {(a, b) for a, b in edges if a != b}
    followed = {b: sum(y == b for _, y in arcs) for _, b in arcs}
    expected = {}
    for target in sorted(followed, key=lambda t: (-followed[t], t))[:5]:
        ring, steps = {target}, 0
        while ring:
            expected |= {(i, target): steps for i in ring}
            steps += 1
            ring = {a for a, b in arcs if b in ring and (a, target) not in expected}
    assert got == expected and max(got.values()) > 16
    with pytest.raises(ConvergenceError):
        steps_to(spark.createDataFrame([(100,)], "target long"), table, max_rounds=5)
