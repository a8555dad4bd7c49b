"""Model jobs: invariants on rows built here and the quality bars on the larger tables."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from keelson.operators.clustering import kmeans
from keelson.plans import passengers, points, ratings


def _elastic_net(x, y, penalty: float, l1_share: float):
    """Coefficients and intercept by coordinate descent; the penalty counts in units of the label's deviation."""
    spread, scale = x.std(axis=0), y.std()
    xs, ys = (x - x.mean(axis=0)) / spread, (y - y.mean()) / scale
    gram, target = xs.T @ xs / len(y), xs.T @ ys / len(y)
    l1, l2 = penalty / scale * l1_share, penalty / scale * (1 - l1_share)
    w = np.zeros(x.shape[1])
    for _ in range(20_000):
        before = w.copy()
        for j in range(len(w)):
            rest = target[j] - gram[j] @ w + gram[j, j] * w[j]
            w[j] = np.sign(rest) * max(abs(rest) - l1, 0.0) / (gram[j, j] + l2)
        if np.abs(w - before).max() < 1e-12:
            break
    coefficients = w * scale / spread
    return coefficients, y.mean() - x.mean(axis=0) @ coefficients


def test_survival_tree_quality(spark, data_root):
    folder = f"{data_root}/sf0.1"
    job = passengers.survival_tree_job(spark, folder).first()
    assert job.n_after >= 10000 and job.n_train + job.n_test == job.n_after
    preds = passengers.survival_tree_predictions(spark, folder)
    majority = preds.agg(F.greatest(F.avg("Survived"), 1 - F.avg("Survived"))).first()[0]
    assert job.accuracy >= majority + 0.05
    assert preds.where((F.col("prediction") == 1) != (F.col("probability_1") > 0.5)).count() == 0
    imp = {r.feature: r.importance for r in passengers.survival_tree_importances(spark, folder).collect()}
    assert sum(imp.values()) == pytest.approx(1.0)
    assert max(imp, key=imp.get) == "GenderCat"


def test_tree_learns_a_planted_rule(spark):
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        gender = rng.choice(["male", "female"])
        age = rng.uniform(1, 80)
        rows.append((i, 1 if gender == "female" else 0, rng.randint(1, 3), f"n{i}", gender, age, 0, 0, "t",
                     rng.uniform(5, 100), None, "S"))
    # Made-up passengers whose survival is exactly "female".
    df = spark.createDataFrame(rows, "PassengerId long, Survived int, Pclass int, Name string, Gender string, "
                                     "Age double, SibSp int, Parch int, Ticket string, Fare double, Cabin string, "
                                     "Embarked string")
    prepared = passengers.split_rows(passengers.prepared_rows(df))
    model = passengers.fit_tree(prepared.where("part = 'train'"))
    preds = passengers.tree_predictions_of(model, prepared.where("part = 'test'"))
    assert preds.where("prediction = Survived").count() == preds.count()


def test_kmeans_assignments_are_nearest_and_cost_matches(spark, data_root):
    folder = f"{data_root}/sf0.01"
    pts = spark.read.parquet(f"{folder}/xy_points.parquet")
    fits = points.fit_points(pts)
    assigned = points.assignments_of(pts, fits).join(pts, "point_id").collect()
    for k, fit in fits.items():
        rows = [r for r in assigned if r.k == k]
        for r in rows:
            distances = [math.dist((r.X, r.Y), centre) for centre in fit.centres]
            assert r.distance == pytest.approx(min(distances)) == pytest.approx(distances[r.cluster])
        assert sum(r.distance**2 for r in rows) == pytest.approx(fit.cost, rel=1e-6)
        assert [sum(r.cluster == i for r in rows) for i in range(k)] == list(fit.sizes)
    costs = {r.k: r.cost for r in points.point_cluster_cost(spark, folder).collect()}
    assert costs[4] < 0.5 * costs[2]


def test_als_beats_the_mean_rating(spark, data_root):
    folder = f"{data_root}/sf0.1"
    errors = ratings.rating_prediction_errors(spark, folder).first()
    rows = ratings.split_ratings(spark.read.parquet(f"{folder}/rating_lines.parquet"))
    mean = rows.where("part = 'train'").agg(F.avg("rating")).first()[0]
    preds = ratings.rating_predictions(spark, folder).where(~F.isnan("prediction"))
    baseline = math.sqrt(preds.agg(F.avg((F.col("rating") - F.lit(mean)) ** 2)).first()[0])
    assert errors.n_scored == errors.n_test - errors.n_dropped
    assert errors.mse == pytest.approx(errors.sse / errors.n_scored)
    assert errors.rmse < baseline


def test_kmeans_finds_separate_groups_and_skips_incomplete_points(spark):
    groups = [(0, 0), (0, 50), (70, 0)]
    rows = [(x + i % 3 + 0.0, y + i // 3 + 0.0, "") for x, y in groups for i in range(9)] + [(None, 1.0, ""), (float("nan"), 2.0, "")]
    found = kmeans(spark.createDataFrame(rows, "a double, b double, cluster string"), ["a", "b"], [1, 3, 40])
    assert sorted(map(tuple, found[3].centres.tolist())) == [(1.0, 1.0), (1.0, 51.0), (71.0, 1.0)]
    assert found[3].sizes == (9, 9, 9) and found[3].cost == pytest.approx(3 * 12) and found[1].sizes == (27,)
    assert sum(found[40].sizes) == 27 and found[40].cost == 0


def test_ranking_quality_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(passengers, "LEVELS_A_BLOCK", 3)
    rng = random.Random(8)
    rows = [(model, rng.randint(0, 1), rng.randint(0, 1), rng.randint(0, 12) / 12) for model in "ab" for _ in range(90)]
    got = {r.model: r for r in passengers.ranking_quality(
        spark.createDataFrame(rows, "model string, label int, prediction int, probability double")).collect()}
    for model in "ab":
        own = [r for r in rows if r[0] == model]
        wins = [(p > q) + (p == q) / 2 for _, x, _, p in own if x for _, y, _, q in own if not y]
        assert got[model].auc == pytest.approx(sum(wins) / len(wins)) and got[model].n_rows == 90
        assert got[model].accuracy == pytest.approx(sum(r[1] == r[2] for r in own) / 90)


def test_the_best_classifier_is_kept(spark, data_root, tmp_path):
    rows = passengers.survival_model_comparison_job(spark, f"{data_root}/sf0.01", str(tmp_path)).collect()
    assert len(rows) == 4 and len({r.n_rows for r in rows}) == 1
    assert [r.best for r in rows] == [r.auc == max(x.auc for x in rows) for r in rows] and all(r.accuracy > 0.6 for r in rows)
    assert (tmp_path / "model").exists()


def test_tuning_keeps_the_setting_with_the_least_error(spark, data_root, tmp_path, monkeypatch):
    monkeypatch.setattr(ratings, "TUNED", [(6, 0.1), (6, 3.0)])
    rows = ratings.recommender_tuning_job(spark, f"{data_root}/sf0.01", str(tmp_path)).collect()
    assert [(r.rank, r.regularisation, r.best) for r in rows] == [(6, 0.1, True), (6, 3.0, False)]
    assert rows[0].n_test == rows[1].n_test > 0 and len(spark.read.parquet(f"{tmp_path}/user_factors").first().features) == 6
