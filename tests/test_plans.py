"""Physical plans: columns are pruned, filters reach the scan, and no join is a cartesian product."""

from __future__ import annotations

import contextlib
import io
import os
import tempfile

from pyspark.sql import functions as F

from keelson.plans import follower, orders, staff
from keelson.sources import files
from keelson.sources.records import CAR


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_flagship_reads_only_the_columns_it_needs(spark, data_root):
    plan = plan_of(orders.avg_order_per_customer(spark, f"{data_root}/sf0.01"))
    assert "ReadSchema: struct<OrderID:bigint,UnitPrice:double,Qty:int,Discount:double>" in plan
    assert "ReadSchema: struct<OrderID:bigint,CustomerID:string>" in plan
    assert "ProductID" not in plan


def test_state_filter_is_pushed_to_the_scan(spark, data_root):
    plan = plan_of(staff.staff_in_washington(spark, f"{data_root}/sf0.01"))
    assert "EqualTo(State,WA)" in plan


def test_sql_comma_join_is_an_equi_join(spark, data_root):
    plan = plan_of(staff.staff_order_sql_job(spark, f"{data_root}/sf0.01",
                                             os.path.join(tempfile.mkdtemp(prefix="keelson-plan-"), "out")))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert "HashJoin" in plan or "SortMergeJoin" in plan


def test_year_filter_prunes_partitions(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="keelson-plan-"), "cars")
    cars = spark.createDataFrame([(2001, "a", "m", None, None), (2002, "b", "n", None, None)], CAR)
    files.write_parquet(cars, path, partition_by=["year"])
    plan = plan_of(spark.read.parquet(path).where(F.col("year") == 2001))
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan


def test_graph_reports_have_no_cartesian_product(spark, data_root):
    folder = f"{data_root}/sf0.001"
    for df in [follower.follower_triplets(spark, folder), follower.follower_graph_counts(spark, folder),
               follower.oldest_follower(spark, folder), follower.adult_follower_subgraph(spark, folder)]:
        plan = plan_of(df)
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
