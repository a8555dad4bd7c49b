"""End-to-end jobs write their side outputs; ordered positions are exact across partitions."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from keelson.operators.relational import positions, side_by_side
from keelson.plans import orders, staff
from keelson.sources import files
from keelson.sources.records import EMPLOYEE


def _out(label: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix=f"keelson-{label}-"), "out")


def test_positions_are_dense_and_follow_the_order(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("v"), F.col("id")).repartition(9)
    got = positions(df, [F.desc("v"), F.asc("id")], "pos").orderBy("pos").collect()
    assert [r.pos for r in got] == list(range(1, 5001))
    assert [(r.v, r.id) for r in got] == sorted(((r.v, r.id) for r in got), key=lambda t: (-t[0], t[1]))


def test_side_by_side_has_no_join(spark):
    a = spark.range(3).agg(F.count("*").alias("a"))
    b = spark.range(5).agg(F.sum("id").alias("b"))
    combined = side_by_side(a, b)
    assert combined.first().asDict() == {"a": 3, "b": 10}


def test_order_job_writes_every_report(spark, data_root):
    out = _out("orders")
    result = orders.customer_order_value_job(spark, f"{data_root}/sf0.001", out)
    assert result.columns == ["CustomerID", "avg_total"]
    for name in ["per_customer", "per_country", "order_facts", "per_customer_year", "revenue_per_month",
                 "avg_per_customer_year"]:
        assert spark.read.parquet(f"{out}/{name}").count() > 0
    flagship = orders.avg_order_per_customer(spark, f"{data_root}/sf0.001")
    assert sorted(map(tuple, result.collect()), key=str) == sorted(map(tuple, flagship.collect()), key=str)


def test_sql_job_side_outputs_and_missing_field(spark, data_root):
    folder = f"{data_root}/sf0.001"
    out = _out("sql")
    staff.staff_order_sql_job(spark, folder, out).collect()
    counts = spark.read.parquet(f"{out}/row_counts").first()
    assert counts.n_staff == spark.read.parquet(f"{folder}/staff.parquet").count()
    wa = spark.read.parquet(f"{out}/washington_staff")
    assert wa.where("State <> 'WA'").count() == 0
    with pytest.raises(ValueError, match="Zip"):
        files.bind_record(spark.read.parquet(f"{folder}/staff.parquet").drop("Zip"), EMPLOYEE)


def test_split_hot_join_equals_a_plain_join(spark):
    from keelson.operators.relational import split_hot_join

    # Key 1 holds most rows, key 3 has no dimension row, key None never matches.
    facts = spark.createDataFrame([(1, i) for i in range(300)] + [(2, 1), (3, 2), (None, 3), (4, 4), (4, 5)],
                                  "k long, x long")
    dim = spark.createDataFrame([(1, "a"), (2, "b"), (4, "d"), (5, "e")], "k long, name string")
    got = sorted(map(tuple, split_hot_join(facts, dim, "k", "k", hot_share=0.1).select("k", "x", "name").collect()))
    want = sorted(map(tuple, facts.join(dim, "k").select("k", "x", "name").collect()))
    assert got == want


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_positions_keep_every_row_with_columns_that_are_not_sorted_by(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        df = spark.range(400_000).select("id", F.xxhash64("id").alias("v"), F.lit("other").alias("extra"))
        got = positions(df, [F.asc("v")], "pos").agg(F.count("*"), F.count_distinct("pos"), F.min("pos"), F.max("pos")).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(got) == (400_000, 400_000, 1, 400_000)
