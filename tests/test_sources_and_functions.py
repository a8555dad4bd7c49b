"""File round trips, record binding, line parsing and scalar functions on rows built here."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest

from keelson.functions.columns import iso_date, numeric_bucket
from keelson.functions.lines import parse_movie_line, parse_rating_line
from keelson.operators import stats
from keelson.sources import files
from keelson.sources.records import CAR, ORDER_TEXT, record


def _fresh(label: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix=f"keelson-{label}-"), "out")


def test_csv_round_trip_keeps_awkward_values(spark):
    schema = record("id bigint, text string, zip string, price double")
    # Made-up values chosen to break naive CSV handling.
    rows = [(1, 'say "hi", then go', "01234", 1.5), (2, None, "98052-1234", None), (3, "trailing ", "00000", 0.0),
            (4, "Ñandú, café", None, -2.25), (5, "", "1", 3.0)]
    df = spark.createDataFrame(rows, schema)
    path = _fresh("csv")
    files.write_csv(df.limit(1), path)
    files.write_csv(df, path)
    back = files.read_csv_inferred(spark, path, schema=schema)
    # CSV cannot tell an empty string from a missing value: both read back as null.
    expected = [tuple(None if v == "" else v for v in r) for r in rows]
    assert sorted(tuple(r) for r in back.collect()) == sorted(expected, key=lambda r: r[0])
    as_text = files.read_csv_text(spark, path)
    assert as_text.dtypes == [(c, "string") for c in schema.fieldNames()]
    hinted = files.read_csv_inferred(spark, path, hints=record("zip string"))
    assert dict(hinted.dtypes)["zip"] == "string"
    assert {r.zip for r in hinted.collect()} == {"01234", "98052-1234", "00000", None, "1"}


def test_partitioned_parquet_keeps_null_year_and_replaces_output(spark):
    cars = spark.createDataFrame([(2001, "a", "m", None, None), (None, "b", "n", 'x, "y"', None)], CAR)
    path = _fresh("parquet")
    files.write_parquet(cars.limit(1), path, partition_by=["year"])
    files.write_parquet(cars, path, partition_by=["year"])
    back = spark.read.schema(CAR).parquet(path).select(*CAR.fieldNames())
    assert sorted(back.collect(), key=str) == sorted(cars.collect(), key=str)


def test_bind_record_matches_names_without_case_and_names_missing_fields(spark):
    df = spark.createDataFrame([("1", "C", "2", "2021-01-01", "X", "extra")],
                               "orderid string, CUSTOMERID string, EmployeeID string, OrderDate string, "
                               "ShipCountry string, Freight string")
    bound = files.bind_record(df, ORDER_TEXT)
    assert bound.columns == ORDER_TEXT.fieldNames()
    assert bound.first().OrderID == "1"
    with pytest.raises(ValueError, match="ShipCountry"):
        files.bind_record(df.drop("ShipCountry"), ORDER_TEXT)


def test_rating_lines_parse_strictly(spark):
    good = spark.createDataFrame([("1::2::3.5::999",), ("7::8::4::1::extra",)], "value string")
    assert [tuple(r) for r in good.select(*parse_rating_line()).collect()] == [(1, 2, 3.5), (7, 8, 4.0)]
    for bad in ["1::2", "x::2::3"]:
        df = spark.createDataFrame([(bad,)], "value string")
        with pytest.raises(Exception, match="malformed rating line"):
            df.select(*parse_rating_line()).collect()


def test_movie_line_parse(spark):
    df = spark.createDataFrame([("12::Le Café (Noir) (1999)::Drama|Crime",)], "value string")
    r = df.select(*parse_movie_line()).first()
    assert (r.movie_id, r.title, r.year, r.genres) == (12, "Le Café (Noir)", 1999, ["Drama", "Crime"])


def test_numeric_bucket_truncates_toward_zero(spark):
    df = spark.createDataFrame([(29.5,), (-7.5,), (-17.5,), (float("nan"),), (None,), (1e300,)], "x double")
    got = [r[0] for r in df.select(numeric_bucket("x", 10)).collect()]
    assert got == [20, 0, -10, None, None, None]


def test_iso_date(spark):
    df = spark.createDataFrame([("1996-07-02",), ("7/2/96",), ("1996-07-02 10:11:12",)], "d string")
    assert [r[0] for r in df.select(iso_date("d")).collect()] == [dt.date(1996, 7, 2), None, dt.date(1996, 7, 2)]


def test_correlation_and_covariance_count_nulls_as_zero(spark):
    df = spark.createDataFrame([(1, 2), (2, 4), (3, 6), (None, 100)], "a int, b int")
    assert stats.pearson_correlation(df, "a", "b").first()[0] == pytest.approx(-0.752645, abs=1e-6)
    assert stats.sample_covariance(df, "a", "b").first()[0] == pytest.approx(-46.666667, abs=1e-6)
    assert stats.pearson_correlation(df, "a", "b", nulls="skip").first()[0] == pytest.approx(1.0)
    assert stats.sample_covariance(df, "a", "b", nulls="skip").first()[0] == pytest.approx(2.0)
    const = spark.createDataFrame([(1, 5), (2, 5)], "a int, b int")
    assert stats.pearson_correlation(const, "a", "b").first()[0] is None


def test_crosstab_covers_the_grid_with_nulls(spark):
    df = spark.createDataFrame([(1, 10), (1, None), (None, 2), (0, 10)], "a int, b int")
    got = {(r.a, r.b): r.n for r in stats.crosstab_long(df, "a", "b").collect()}
    assert len(got) == 9
    assert got[(1, 10)] == 1 and got[(None, 2)] == 1 and got[(0, None)] == 0


def test_missing_rows_include_nan(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "x double")
    assert stats.complete_rows(df).count() == 1
    audit = stats.missing_row_audit(df).first()
    assert (audit.n_before, audit.n_after, audit.n_dropped) == (3, 1, 2)


def test_describe_columns(spark):
    df = spark.createDataFrame([(1, None), (3, None), (None, None)], "x int, y int")
    got = {r.column_name: r for r in stats.describe_columns(df, ["x", "y"]).collect()}
    assert (got["x"].n, got["x"].mean, got["x"].min, got["x"].max) == (2, 2.0, 1.0, 3.0)
    assert math.isclose(got["x"].stddev, math.sqrt(2))
    assert (got["y"].n, got["y"].mean, got["y"].stddev) == (0, None, None)


def test_csv_files_are_bound_by_their_own_headers(spark):
    folder = _fresh("folder")
    os.makedirs(folder)
    # Made-up deliveries with headers that differ in order, case, quoting and columns.
    texts = {"a.csv": 'id,name,price\n1,"x, ""y""",2.5\n2,,\n', "b b.csv": '"PRICE","id","colour"\n3.5,3,red\n',
             "c.csv": "﻿name,price,id\n0012,1,4\n", "d.csv": "id,name,price\n", "e.csv": "colour\nred\n"}
    for name, text in texts.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as file:
            file.write(text)
    rows = files.read_csv_folder(spark, folder, record("id bigint, name string, price double"))
    assert sorted(map(tuple, rows.collect())) == [(1, 'x, "y"', 2.5), (2, None, None), (3, None, 3.5), (4, "0012", 1.0)]
    with pytest.raises(ValueError, match="declared"):
        files.read_csv_folder(spark, folder, record("weight double"))
