"""Staff, mileage, passenger, point and rating reports against their plain-SQL statements."""

from __future__ import annotations

import pytest

from keelson.plans import  ratings


def test_approximate_raters_within_bounds(spark, data_root):
    from tests.compare import duckdb_rows

    folder = f"{data_root}/sf0.1"
    got = {r.product: r.n_users for r in ratings.approx_raters_per_movie(spark, folder).collect()}
    _, exact = duckdb_rows(folder, "SELECT CAST(split_part(value, '::', 2) AS INTEGER), "
                                   "count(DISTINCT split_part(value, '::', 1)) FROM rating_lines GROUP BY 1")
    exact = dict(exact)
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert got[k] == n if n < 100 else abs(got[k] - n) <= 0.05 * n
