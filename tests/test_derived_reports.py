"""Order cleaning, baskets, cohorts, teams, suggestions and rating reports: plain SQL and hand-worked rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from keelson.operators.hierarchy import roll_up
from keelson.plans import  ratings
from keelson.sources.files import write_csv
from keelson.sources.schemas import column_types, read_csv_by_values


def test_roll_up_over_chains_trees_and_circles(spark):
    parents = {1: None, 2: 1, 3: 1, 4: 2, 5: 99,                  # a tree, and a parent that doesn't exist
               10: 12, 11: 10, 12: 11, 13: 11, 14: 13,            # a circle of three with a tail of two
               20: 20, 21: 20}                                    # a row that is its own parent
    parents |= {i: i - 1 for i in range(101, 200)} | {100: None}  # a long chain
    rows = spark.createDataFrame([(k, p, 1) for k, p in parents.items()], "id long, parent long, n long")
    got = {r.id: r.n for r in roll_up(rows, "id", "parent", ["n"]).collect()}

    def chain(k):
        seen = {k}
        while (k := parents.get(k)) in parents and k not in seen:
            seen.add(k)
        return seen
    assert got == {k: sum(k in chain(other) for other in parents) for k in parents}


def test_column_types_follow_all_values(spark, tmp_path):
    rows = [("007", "3000000000", "1", "2024-02-29", "2024-02-29", "12345", None, "a\nb", "1"),
            ("-2", "1", "2.5e3", None, "2024-02-30", "12345-6789", None, "1", "99999999999999999999")]
    names = ["int", "bigint", "double", "date", "no_date", "zip", "empty", "text", "huge"]
    df = spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names))
    expected = ["int", "bigint", "double", "date", "string", "string", "string", "string", "double"]
    assert [r.type for r in column_types(df).orderBy("position").collect()] == expected
    write_csv(df, f"{tmp_path}/csv")
    back = read_csv_by_values(spark, f"{tmp_path}/csv", line_breaks=True)
    assert [t for _, t in back.dtypes] == expected
    assert {r["int"] for r in back.collect()} == {7, -2} and back.count() == 2


def test_top_picks_are_the_best_unrated_films(spark, data_root):
    rated = ratings.parse_ratings(spark.read.parquet(f"{data_root}/sf0.001/rating_lines.parquet"))
    model = ratings.fit_als(rated)
    picks = {}
    for r in ratings.top_picks_of(model, rated).orderBy("user", "position").collect():
        picks.setdefault(r.user, []).append((r.position, r.product))
    users = rated.select("user").distinct()
    scored = model.transform(users.crossJoin(rated.select("product").distinct())).join(rated, ["user", "product"], "left_anti")
    best = {}
    for r in scored.orderBy("user", F.desc("prediction"), "product").collect():
        best.setdefault(r.user, {})[r["product"]] = r.prediction
    assert set(picks) == set(best) == {r.user for r in users.collect()}
    for user, found in picks.items():
        assert [p for p, _ in found] == list(range(1, min(10, len(best[user])) + 1))
        worst = sorted(best[user].values(), reverse=True)[len(found) - 1]
        assert all(best[user][product] >= worst - 1e-4 for _, product in found)
