"""Film ratings: parsing ``::`` lines, catalogue summaries and matrix-factorisation recommendations.

Rating lines are parsed with column expressions (split, strict casts) so the
parse stays in generated code; a malformed line fails the job. The
recommender splits lines 80/20 by a seeded hash of the line, fits explicit
ALS (rank 12, regularisation 0.1, 20 rounds) with ``pyspark.ml`` and scores
the test part; ALS checkpoints its factors to the shared checkpoint folder.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.functions.lines import parse_movie_line, parse_rating_line, split_fields
from keelson.operators.ml import regression_metrics, seeded_split_column
from keelson.operators.relational import side_by_side
from keelson.session import at_once, checkpoint_root, read_table, scratch_folder, stored_table
from keelson.sources.files import write_parquet

# Factorisation settings of the recommender program.
RANK = 12
REG_PARAM = 0.1
MAX_ITER = 20
TEST_SHARE = 0.2
SPLIT_SEED = 11
ALS_SEED = 13
# Ranks and regularisations that the tuning job compares.
TUNED = [(rank, regularisation) for rank in (6, 12, 24) for regularisation in (0.03, 0.1, 0.3)]
# So many settings are trained at the same time; each keeps its own copy of the ratings in memory or on disk.
TRAINED_AT_ONCE = 3


def parse_ratings(lines: DataFrame, with_ts: bool = False) -> DataFrame:
    """Typed ``user, product, rating`` (and ``ts``) of every line; fails on a malformed line."""
    return lines.select(*parse_rating_line("value", with_ts=with_ts))


def split_ratings(lines: DataFrame) -> DataFrame:
    """Parsed ratings with ``part`` (train or test) from a seeded hash of the whole line."""
    return lines.select(*parse_rating_line("value"), seeded_split_column(SPLIT_SEED, TEST_SHARE, "value").alias("part"))


def fit_als(train: DataFrame, rank: int = RANK, regularisation: float = REG_PARAM) -> ALSModel:
    checkpoint_root(train.sparkSession)
    als = ALS(rank=rank, regParam=regularisation, maxIter=MAX_ITER, userCol="user", itemCol="product",
              ratingCol="rating", coldStartStrategy="nan", implicitPrefs=False, seed=ALS_SEED,
              checkpointInterval=10)
    return als.fit(train)


def predict(model: ALSModel, test: DataFrame) -> DataFrame:
    """Float prediction per test row; NaN when the user or product was not trained."""
    return model.transform(test.select("user", "product", "rating")).select("user", "product", "rating", "prediction")


def prediction_errors_of(predictions: DataFrame) -> DataFrame:
    """One row: test rows, unscorable rows, scored rows and SSE, MSE, RMSE over the scored ones."""
    return regression_metrics(predictions, "rating").select(
        F.col("n_rows").alias("n_test"), (F.col("n_rows") - F.col("n")).alias("n_dropped"), F.col("n").alias("n_scored"),
        "sse", "mse", "rmse")


def line_counts_of(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    return side_by_side(ratings.agg(F.count("*").alias("n_ratings")), users.agg(F.count("*").alias("n_users")),
                        movies.agg(F.count("*").alias("n_movies")))


# ---------------------------------------------------------------------------
# Reports over a folder of tables.


def _lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def rating_line_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Typed (user, product, rating) of every rating line."""
    return parse_ratings(_lines(spark, folder, "rating_lines"))


def source_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the rating, user and movie files."""
    return line_counts_of(_lines(spark, folder, "rating_lines"), _lines(spark, folder, "user_lines"),
                          _lines(spark, folder, "movie_lines"))


def movie_catalogue_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Movie id, title, year and genres of every catalogue line."""
    return _lines(spark, folder, "movie_lines").select(*parse_movie_line("value"))


def movie_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rating count and mean per catalogue movie with title and year.

    Ratings are aggregated per product before meeting the catalogue, so a
    movie on a large share of all lines is one row at the join.
    """
    ratings = parse_ratings(_lines(spark, folder, "rating_lines"))
    per_movie = ratings.groupBy("product").agg(F.count("*").alias("n_ratings"), F.avg("rating").alias("avg_rating"))
    catalogue = _lines(spark, folder, "movie_lines").select(*parse_movie_line("value"))
    joined = catalogue.join(per_movie, catalogue["movie_id"] == per_movie["product"], "left")
    return joined.select("movie_id", "title", "year", F.coalesce("n_ratings", F.lit(0)).cast("bigint").alias("n_ratings"),
                         "avg_rating")


def approx_raters_per_movie(spark: SparkSession, folder: str, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct raters per product with mergeable HLL sketches (exact at small counts)."""
    ratings = parse_ratings(_lines(spark, folder, "rating_lines"), with_ts=True)
    return ratings.groupBy("product").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user", lg_config_k)).alias("n_users"))


def rating_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """ALS prediction for every held-out rating line."""
    rows = split_ratings(_lines(spark, folder, "rating_lines"))
    model = fit_als(rows.where("part = 'train'"))
    return predict(model, rows.where("part = 'test'"))


def rating_prediction_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Unscorable count and RMSE, MSE and SSE of the held-out predictions."""
    return prediction_errors_of(rating_predictions(spark, folder))


def movie_recommendation_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The recommender program end to end; side output ``elapsed`` (seconds from load to evaluation)."""
    output = output or scratch_folder(spark, "movie-recommendation")
    started = time.perf_counter()
    ratings_lines = _lines(spark, folder, "rating_lines")
    counts = line_counts_of(ratings_lines, _lines(spark, folder, "user_lines"), _lines(spark, folder, "movie_lines"))
    rows = split_ratings(ratings_lines)
    train, test = rows.where("part = 'train'"), rows.where("part = 'test'")
    model = fit_als(train)
    errors = prediction_errors_of(predict(model, test))
    sizes = rows.agg(F.count_if(F.col("part") == "train").alias("n_train"))
    result = side_by_side(counts, sizes, errors).select(
        "n_ratings", "n_users", "n_movies", "n_train", "n_test", "n_dropped", "rmse", "mse", "sse")
    write_parquet(result, f"{output}/report")
    elapsed = time.perf_counter() - started
    write_parquet(spark.createDataFrame([(elapsed,)], "seconds double"), f"{output}/elapsed")
    return spark.read.parquet(f"{output}/report")


def rating_user_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings per user with the first and last rating time, most active first."""
    ratings = parse_ratings(_lines(spark, folder, "rating_lines"), with_ts=True)
    return (ratings.groupBy("user").agg(F.count("*").alias("n_ratings"), F.min("ts").alias("first_ts"),
                                        F.max("ts").alias("last_ts"))
            .orderBy(F.desc("n_ratings"), "user"))


def genre_audience_of(ratings: DataFrame, users: DataFrame, films: DataFrame) -> DataFrame:
    """Ratings, distinct users and mean rating per genre, gender and age group.

    Takes parsed ``ratings``, ``users`` (user, gender, age_group) and ``films`` (product, genre), each
    without repeats. Ratings are summed per user and film first, so neither a very active user nor a very
    popular film sends all its lines to the joins.
    """
    per_film = ratings.groupBy("user", "product").agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
    per_user = (per_film.join(films, "product").groupBy("user", "genre")
                .agg(F.sum("n").alias("n"), F.sum("total").alias("total")))
    return (per_user.join(users, "user").groupBy("genre", "gender", "age_group")
            .agg(F.sum("n").alias("n_ratings"), F.count("*").alias("n_users"),
                 (F.sum("total") / F.sum("n")).alias("avg_rating")))


def genre_audience_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """How each gender and age group rates each genre, from the three rating files; written to ``output``."""
    output = output or scratch_folder(spark, "genre-audience")
    fields = split_fields("value")
    users = _lines(spark, folder, "user_lines").select(
        fields[0].cast("int").alias("user"), fields[1].alias("gender"), fields[2].cast("int").alias("age_group"))
    films = _lines(spark, folder, "movie_lines").select(*parse_movie_line("value")).select(
        F.col("movie_id").alias("product"), F.explode("genres").alias("genre"))
    audience = genre_audience_of(parse_ratings(_lines(spark, folder, "rating_lines")), users.distinct(), films.distinct())
    write_parquet(audience, f"{output}/genre_audience")
    return spark.read.parquet(f"{output}/genre_audience")


def top_picks_of(model: ALSModel, ratings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest prediction among those a user hasn't rated, ties by smaller product.

    Products are films of a catalogue: their factors (about 50 bytes a film) go to every task, and a user's
    rated films fit in one row. Users are spread over the tasks, which score a few hundred at a time.
    """
    spark = ratings.sparkSession
    films = model.itemFactors.orderBy("id").toPandas()
    shared = spark.sparkContext.broadcast((films["id"].to_numpy(), np.array(films["features"].tolist(), "float32")))
    rated = ratings.groupBy("user").agg(F.collect_set("product").alias("rated"))
    users = model.userFactors.withColumnRenamed("id", "user").join(rated, "user")

    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, factors = shared.value
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.iloc[start:start + 256]
                scores = np.array(part["features"].tolist(), "float32") @ factors.T
                rows = []
                for user, seen, score in zip(part["user"], part["rated"], scores):
                    score[np.searchsorted(ids, seen)] = -np.inf
                    n = min(k, len(ids) - len(seen))
                    if n > 0:
                        least = np.partition(score, len(ids) - n)[len(ids) - n]
                        near = np.flatnonzero(score >= least)
                        best = near[np.argsort(-score[near], kind="stable")][:n]
                        rows += [(user, i + 1, ids[b], score[b]) for i, b in enumerate(best)]
                yield pd.DataFrame(rows, columns=["user", "position", "product", "prediction"])

    return users.mapInPandas(pick, "user int, position int, product int, prediction float")


def movie_top_picks_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Learn from all ratings, then write ten unrated films per user, best first, to ``output``."""
    output = output or scratch_folder(spark, "movie-top-picks")
    ratings = parse_ratings(_lines(spark, folder, "rating_lines"))
    fields = split_fields("value")
    titles = _lines(spark, folder, "movie_lines").select(
        fields[0].cast("int").alias("product"), F.regexp_replace(fields[1], r" \(\d{4}\)$", "").alias("title"))
    picks = top_picks_of(fit_als(ratings), ratings).join(titles, "product", "left")
    write_parquet(picks.select("user", "position", "product", "title", "prediction"), f"{output}/top_picks")
    return spark.read.parquet(f"{output}/top_picks")


def current_ratings_of(lines: DataFrame) -> DataFrame:
    """``user, product, rating``: the latest rating of each pair, the highest where times are equal."""
    rated = parse_ratings(lines, with_ts=True).groupBy("user", "product").agg(F.max(F.struct("ts", "rating")).alias("last"))
    return rated.select("user", "product", "last.rating")


def similar_movies_of(lines: DataFrame, n_similar: int = 10, shrink: int = 10) -> DataFrame:
    """The films that the same users rate alike: ``product, position, similar, similarity, n_common``.

    Similarity is the cosine of the users' deviations from their own mean, drawn toward 0 where few users
    rated both films. A user's films are paired once, the smaller id first, and pairs are summed map-side;
    no user has more pairs than the catalogue.
    """
    rated = current_ratings_of(lines)
    means = rated.groupBy("user").agg(F.avg("rating").alias("mean"))
    deviations = stored_table(rated.join(means, "user").select("user", "product", (F.col("rating") - F.col("mean")).alias("d")), "deviations")
    other = deviations.select("user", F.col("product").alias("similar"), F.col("d").alias("e"))
    pairs = deviations.join(other, "user").where("product < similar").groupBy("product", "similar").agg(
        F.sum(F.col("d") * F.col("e")).alias("dot"), F.count("*").alias("n_common"))
    norms = deviations.groupBy("product").agg(F.sqrt(F.sum(F.col("d") * F.col("d"))).alias("norm"))
    cosine = F.try_divide("dot", F.col("norm") * F.col("other_norm"))
    scored = (pairs.join(norms, "product").join(norms.select(F.col("product").alias("similar"), F.col("norm").alias("other_norm")), "similar")
              .withColumn("similarity", F.round(cosine * F.col("n_common") / (F.col("n_common") + shrink), 6)).where("similarity > 0"))
    both = F.explode(F.array(F.struct("product", "similar"), F.struct(F.col("similar").alias("product"), F.col("product").alias("similar"))))
    best = Window.partitionBy("product").orderBy(F.desc("similarity"), "similar")
    return (scored.select(both.alias("of"), "similarity", "n_common").select("of.*", "similarity", "n_common")
            .withColumn("position", F.row_number().over(best)).where(F.col("position") <= n_similar)
            .select("product", "position", "similar", "similarity", "n_common"))


def similar_movies_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the ten most similar films of every film to ``<output>/similar`` and return them."""
    output = output or scratch_folder(spark, "similar-movies")
    write_parquet(similar_movies_of(_lines(spark, folder, "rating_lines")), f"{output}/similar")
    return spark.read.parquet(f"{output}/similar")


def recommender_tuning_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """``rank, regularisation, n_test, rmse, best`` of every setting in ``TUNED``, by error on held-out ratings.

    All lines of one (user, product) pair are on the same side of the split. The best setting is trained
    again on all ratings, and its factors are written to ``<output>/user_factors`` and ``product_factors``.
    """
    output = output or scratch_folder(spark, "recommender-tuning")
    ratings = parse_ratings(_lines(spark, folder, "rating_lines"))
    rows = stored_table(ratings.withColumn("part", seeded_split_column(SPLIT_SEED, TEST_SHARE, "user", "product")), "split-ratings")
    train, test = rows.where("part = 'train'").persist(), rows.where("part = 'test'")

    def tried_setting(rank: int, regularisation: float) -> tuple:
        errors = prediction_errors_of(predict(fit_als(train, rank, regularisation), test)).first()
        return rank, regularisation, errors.n_scored, errors.rmse

    tried = []
    try:
        for start in range(0, len(TUNED), TRAINED_AT_ONCE):
            tried += at_once(*[partial(tried_setting, *setting) for setting in TUNED[start:start + TRAINED_AT_ONCE]])
    finally:
        train.unpersist()
    best = min(tried, key=lambda t: (t[3] if t[3] is not None else float("inf"), t[0], t[1]))
    if best[2]:
        model = fit_als(rows, best[0], best[1])
        write_parquet(model.userFactors, f"{output}/user_factors")
        write_parquet(model.itemFactors, f"{output}/product_factors")
    return spark.createDataFrame([(*t, t is best) for t in tried],
                                 "rank int, regularisation double, n_test bigint, rmse double, best boolean")
