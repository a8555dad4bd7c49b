"""Streaming jobs: rating ingestion, per-movie running statistics, latest-rating upsert,
weekly charts and monthly revenue from arriving order lines.

All take a landing folder of Parquet files (searched recursively, so
arrivals may sit in dated subfolders) and an output folder; progress
lives in ``<output>/_checkpoint``. ``trigger`` defaults to processing every
available file and stopping, which is how a scheduled restartable run
behaves; pass ``{"processingTime": "1 minute"}`` to keep a job running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.functions.columns import iso_date, line_net_price
from keelson.functions.lines import parse_rating_line
from keelson.sources.records import ORDER_LINE, RATING
from keelson.streaming import keyed_table

LINE_SCHEMA = "value string"


def _run(query_builder, output: str, trigger: dict | None):
    writer = query_builder.option("checkpointLocation", f"{output}/_checkpoint")
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer


def _wait(query) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def _lines_stream(spark: SparkSession, landing: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(LINE_SCHEMA).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


def ingest_ratings(spark: SparkSession, landing: str, output: str, trigger: dict | None = None,
                   max_files: int | None = None) -> DataFrame:
    """Append typed ratings (user, product, rating, ts) of arriving lines to ``<output>/ratings``.

    A line that does not parse fails the stream. The file sink's log makes
    every line land exactly once across stops and restarts.
    """
    typed = _lines_stream(spark, landing, max_files).select(*parse_rating_line("value", with_ts=True))
    query = _run(typed.writeStream.format("parquet").outputMode("append"), output, trigger).start(f"{output}/ratings")
    _wait(query)
    if not keyed_table.table_exists(spark, f"{output}/ratings"):
        return spark.createDataFrame([], RATING)
    return spark.read.parquet(f"{output}/ratings")


def _totals_by_batch(stream: DataFrame, totals, path: str, keys: list[str], output: str, trigger: dict | None) -> None:
    """Append the totals of every micro-batch, marked with its number, to the keyed table at ``path``.

    A batch that is replayed after a stop has the same number and rows, so it counts once when read.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counted = totals(batch).withColumn("batch", F.lit(batch_id).cast("bigint"))
        keyed_table.merge(counted, path, keys=["batch", *keys], prefer=[c for c in counted.columns if c not in ("batch", *keys)])

    _wait(_run(stream.writeStream.foreachBatch(write_batch), output, trigger).start())


def movie_rating_stats(spark: SparkSession, landing: str, output: str, trigger: dict | None = None,
                       max_files: int | None = None) -> DataFrame:
    """Running count and mean rating per product, from the totals of each micro-batch in ``<output>/stats``.

    Late lines count like any other.
    """
    ratings = _lines_stream(spark, landing, max_files).select(*parse_rating_line("value"))
    _totals_by_batch(
        ratings, lambda batch: batch.groupBy("product").agg(F.count("*").alias("n_ratings"), F.sum("rating").alias("sum_rating")),
        f"{output}/stats", ["product"], output, trigger)
    batches = keyed_table.read(spark, f"{output}/stats", ["batch", "product"], ["n_ratings", "sum_rating"],
                               "batch bigint, product int, n_ratings bigint, sum_rating double")
    return batches.groupBy("product").agg(F.sum("n_ratings").alias("n_ratings"),
                                          (F.sum("sum_rating") / F.sum("n_ratings")).alias("avg_rating"))


def upsert_latest_ratings(spark: SparkSession, lines: DataFrame, table: str) -> None:
    """Merge rating lines into the keyed table of current ratings per (user, product).

    The line with the greatest ts wins, ties by the higher rating, so batches
    may arrive in any order and a batch may be applied twice.
    """
    ratings = lines.select(*parse_rating_line("value", with_ts=True))
    keyed_table.merge(ratings, table, keys=["user", "product"], prefer=["ts", "rating"])


def latest_ratings(spark: SparkSession, table: str) -> DataFrame:
    """The current rating of every (user, product) in the keyed table ``table``."""
    return keyed_table.read(spark, table, ["user", "product"], ["ts", "rating"],
                            "user int, product int, rating double, ts bigint").select("user", "product", "rating", "ts")


def latest_ratings_stream(spark: SparkSession, landing: str, output: str, trigger: dict | None = None,
                          max_files: int | None = None) -> DataFrame:
    """Keep ``<output>/latest`` current as rating lines arrive, one merge per micro-batch."""
    table = f"{output}/latest"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        upsert_latest_ratings(spark, batch, table)

    stream = _lines_stream(spark, landing, max_files)
    query = _run(stream.writeStream.foreachBatch(write_batch), output, trigger).start()
    _wait(query)
    return latest_ratings(spark, table)


def order_revenue(spark: SparkSession, landing: str, headers: DataFrame, output: str,
                  trigger: dict | None = None, max_files: int | None = None) -> DataFrame:
    """Revenue per (Month, Year) from arriving order lines, from the totals of each micro-batch in ``<output>/revenue``.

    ``headers`` is reference data: a line counts once for every header row of
    its order, repeats included, and never without one. It is kept in memory
    or on the executors' disks while the stream runs. Late lines add to their own month.
    """
    date = iso_date("OrderDate")
    calendar = headers.select("OrderID", F.month(date).alias("Month"), F.year(date).alias("Year")).persist()
    reader = spark.readStream.schema(ORDER_LINE).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    lines = reader.parquet(landing).select("OrderID", line_net_price().alias("net"))
    try:
        _totals_by_batch(
            lines, lambda batch: batch.join(calendar, "OrderID").groupBy("Month", "Year").agg(F.sum("net").alias("revenue")),
            f"{output}/revenue", ["Month", "Year"], output, trigger)
    finally:
        calendar.unpersist()
    return revenue_so_far(spark, output)


def revenue_so_far(spark: SparkSession, output: str) -> DataFrame:
    """Current revenue per (Month, Year)."""
    batches = keyed_table.read(spark, f"{output}/revenue", ["batch", "Month", "Year"], ["revenue"],
                               "batch bigint, Month int, Year int, revenue double")
    return batches.groupBy("Month", "Year").agg(F.sum("revenue").alias("revenue"))


def _charted(counts: DataFrame, size: int) -> DataFrame:
    best = Window.partitionBy("week").orderBy(F.desc("n_ratings"), "product")
    return (counts.withColumn("position", F.row_number().over(best)).where(F.col("position") <= size)
            .select("week", "position", "product", "n_ratings", "avg_rating"))


def weekly_movie_chart(spark: SparkSession, landing: str, output: str, trigger: dict | None = None,
                       max_files: int | None = None, size: int = 10) -> DataFrame:
    """The ``size`` most rated films of every week (its Monday, in UTC), from the counts of each micro-batch.

    A line counts in the week of its own time, so late ones change the chart of their week. Ties go to
    the smaller product id. ``<output>/counts`` holds the counts; the chart is current after every batch.
    """
    ratings = _lines_stream(spark, landing, max_files).select(*parse_rating_line("value", with_ts=True))
    day = F.date_from_unix_date(F.floor(F.col("ts") / 86400).cast("int"))  # days need no session time zone
    dated = ratings.select("product", "rating", F.date_sub(day, F.weekday(day)).alias("week"))
    _totals_by_batch(
        dated, lambda batch: batch.groupBy("week", "product").agg(F.count("*").alias("n"), F.sum("rating").alias("sum_rating")),
        f"{output}/counts", ["week", "product"], output, trigger)
    batches = keyed_table.read(spark, f"{output}/counts", ["batch", "week", "product"], ["n", "sum_rating"],
                               "batch bigint, week date, product int, n bigint, sum_rating double")
    return _charted(batches.groupBy("week", "product").agg(
        F.sum("n").alias("n_ratings"), (F.sum("sum_rating") / F.sum("n")).alias("avg_rating")), size)
