"""Streaming jobs stop and restart without losing or repeating input; merges are idempotent."""

from __future__ import annotations

import os
import tempfile

import pytest

from keelson.streaming import jobs, keyed_table


def _folder(label: str) -> str:
    return tempfile.mkdtemp(prefix=f"keelson-{label}-")


def _land(spark, landing: str, name: str, lines: list[str]) -> None:
    spark.createDataFrame([(v,) for v in lines], "value string").coalesce(1).write.parquet(
        os.path.join(landing, name))


def test_rating_ingest_restarts_exactly_once(spark):
    root = _folder("ingest")
    landing, out = os.path.join(root, "landing"), os.path.join(root, "out")
    _land(spark, landing, "a", ["1::10::4::100", "1::10::4::100", "2::11::3::101"])
    first = jobs.ingest_ratings(spark, landing, out)
    assert first.count() == 3
    _land(spark, landing, "b", ["3::12::5::102"])
    again = jobs.ingest_ratings(spark, landing, out)
    assert sorted(tuple(r) for r in again.collect()) == [
        (1, 10, 4.0, 100), (1, 10, 4.0, 100), (2, 11, 3.0, 101), (3, 12, 5.0, 102)]
    jobs.ingest_ratings(spark, landing, out)
    assert spark.read.parquet(os.path.join(out, "ratings")).count() == 4


def test_rating_ingest_fails_on_a_bad_line(spark):
    root = _folder("bad")
    landing = os.path.join(root, "landing")
    _land(spark, landing, "a", ["1::10::4::100", "1::oops"])
    with pytest.raises(Exception, match="malformed rating line"):
        jobs.ingest_ratings(spark, landing, os.path.join(root, "out"))


def test_movie_stats_restart_counts_each_line_once(spark):
    root = _folder("stats")
    landing, out = os.path.join(root, "landing"), os.path.join(root, "out")
    _land(spark, landing, "a", ["1::10::4::100", "2::10::2::50"])
    jobs.movie_rating_stats(spark, landing, out)
    _land(spark, landing, "b", ["3::10::3::10", "3::11::5::10"])
    got = {r.product: (r.n_ratings, r.avg_rating) for r in jobs.movie_rating_stats(spark, landing, out).collect()}
    assert got == {10: (3, 3.0), 11: (1, 5.0)}


def test_latest_rating_upsert_is_order_free_and_idempotent(spark):
    table = os.path.join(_folder("upsert"), "latest")
    b1 = spark.createDataFrame([("1::10::4::100",), ("1::10::2::90",), ("2::10::1::5",)], "value string")
    b2 = spark.createDataFrame([("1::10::3::100",), ("1::10::1::80",), ("2::10::5::7",)], "value string")
    for batch in (b2, b1, b1, b2):
        jobs.upsert_latest_ratings(spark, batch, table)
    got = sorted(tuple(r) for r in jobs.latest_ratings(spark, table).collect())
    assert got == [(1, 10, 4.0, 100), (2, 10, 5.0, 7)]


def test_a_replayed_or_cut_off_batch_counts_once(spark):
    table = os.path.join(_folder("keyed"), "t")
    schema = "batch long, k int, v double"
    for rows in ([(0, 1, 5.0)], [(0, 1, 5.0), (0, 2, 1.0)], [(1, 1, 2.0)]):  # the first try of batch 0 was cut off
        keyed_table.merge(spark.createDataFrame(rows, schema), table, ["batch", "k"], ["v"])
    current = keyed_table.read(spark, table, ["batch", "k"], ["v"], schema)
    assert sorted(map(tuple, current.collect())) == [(0, 1, 5.0), (0, 2, 1.0), (1, 1, 2.0)]


def test_late_lines_change_the_chart_of_their_own_week(spark):
    root = _folder("chart")
    landing, out = os.path.join(root, "landing"), os.path.join(root, "out")
    monday = 1_704_067_200  # 2024-01-01 00:00 UTC
    _land(spark, landing, "a", [f"1::10::4::{monday}", f"1::11::2::{monday + 7 * 86400 - 1}", f"1::12::5::{monday - 1}"])
    first = jobs.weekly_movie_chart(spark, landing, out, size=1)
    assert sorted(map(str, (r.week for r in first.collect()))) == ["2023-12-25", "2024-01-01"]
    _land(spark, landing, "b", [f"3::11::3::{monday + 5}"])
    got = {(str(r.week), r.position): tuple(r)[2:] for r in jobs.weekly_movie_chart(spark, landing, out, size=1).collect()}
    assert got == {("2023-12-25", 1): (12, 1, 5.0), ("2024-01-01", 1): (11, 2, 2.5)}


def test_order_revenue_stream_matches_batch_and_survives_restart(spark):
    root = _folder("revenue")
    landing, out = os.path.join(root, "landing"), os.path.join(root, "out")
    headers = spark.createDataFrame(
        [(1, "A", 1, "2021-03-05", "X"), (1, "A", 1, "2021-03-05", "X"), (2, "B", 1, "bad", "Y"),
         (3, "C", 1, "2022-01-01 10:00:00", "Z")],
        "OrderID long, CustomerID string, EmployeeID long, OrderDate string, ShipCountry string")
    schema = "OrderID long, ProductID long, UnitPrice double, Qty int, Discount double"
    spark.createDataFrame([(1, 1, 10.0, 1, 0.0), (2, 1, 5.0, 2, 0.5)], schema).coalesce(1).write.parquet(
        os.path.join(landing, "a"))
    jobs.order_revenue(spark, landing, headers, out)
    spark.createDataFrame([(1, 2, 1.0, 4, 0.25), (3, 1, None, 1, 0.0), (9, 1, 7.0, 1, 0.0)], schema).coalesce(1) \
        .write.parquet(os.path.join(landing, "b"))
    jobs.order_revenue(spark, landing, headers, out)
    got = {(r.Month, r.Year): r.revenue for r in jobs.revenue_so_far(spark, out).collect()}
    assert got == {(3, 2021): 26.0, (None, None): 5.0, (1, 2022): None}


def test_streams_over_an_empty_landing_folder_return_empty_tables(spark):
    root = _folder("empty")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    assert jobs.ingest_ratings(spark, landing, os.path.join(root, "a")).count() == 0
    assert jobs.movie_rating_stats(spark, landing, os.path.join(root, "b")).count() == 0
    assert jobs.latest_ratings_stream(spark, landing, os.path.join(root, "c")).count() == 0
    headers = spark.createDataFrame([], "OrderID long, OrderDate string")
    assert jobs.order_revenue(spark, landing, headers, os.path.join(root, "d")).count() == 0
