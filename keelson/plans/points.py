"""X/Y points: k-means clustering for k = 2 and 4, and the scientific functions program.

K-means runs several starts for both numbers of clusters at once: each of at most
20 rounds is one aggregation of per-centre sums, and only the centres reach the
driver. The start of lowest cost counts, as one start may end in a poor optimum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.columns import safe_hypot, safe_ln, safe_log10, safe_sqrt
from keelson.operators.clustering import Clusters, kmeans, nearest_centre
from keelson.session import read_table, scratch_folder
from keelson.sources.files import write_parquet

KS = (2, 4)
# The literal values of the math program.
LITERAL_VALUES = [10, 100, 1000]


def _points(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "xy_points")


def fit_points(points: DataFrame) -> dict[int, Clusters]:
    """The fitted clusters for each k."""
    return kmeans(points, ["X", "Y"], KS)


def assignments_of(points: DataFrame, fits: dict[int, Clusters]) -> DataFrame:
    """Nearest centre of every point, for each k, with the Euclidean distance to it."""
    nearest = F.array(*[F.struct(F.lit(k).alias("k"), nearest_centre(["X", "Y"], fit.centres).alias("to"))
                        for k, fit in fits.items()])
    return points.select("point_id", F.explode(nearest).alias("of")).select(
        "point_id", "of.k", "of.to.cluster", F.sqrt("of.to.distance").alias("distance"))


# ---------------------------------------------------------------------------
# Reports over a folder of tables.


def point_cluster_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest centre and distance of every point for k = 2 and k = 4."""
    points = _points(spark, folder)
    return assignments_of(points, fit_points(points))


def point_cluster_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Within-cluster sum of squares and point count for k = 2 and k = 4."""
    rows = [(k, fit.cost, sum(fit.sizes)) for k, fit in fit_points(_points(spark, folder)).items()]
    return spark.createDataFrame(rows, "k int, cost double, n_points bigint")


def point_clustering_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The clustering program: centres, sizes and cost per k; side output ``assignments``."""
    output = output or scratch_folder(spark, "point-clustering")
    points = _points(spark, folder)
    fits = fit_points(points)
    write_parquet(assignments_of(points, fits), f"{output}/assignments")
    rows = [(k, i, float(x), float(y), n, fit.cost)
            for k, fit in fits.items() for i, ((x, y), n) in enumerate(zip(fit.centres, fit.sizes))]
    return spark.createDataFrame(rows, "k int, cluster int, center_x double, center_y double, size bigint, cost double")


def literal_functions(spark: SparkSession) -> DataFrame:
    """ln, log10 and sqrt of the program's literal values."""
    values = spark.createDataFrame([(v,) for v in LITERAL_VALUES], "value int")
    return values.select("value", safe_ln("value").alias("ln"), safe_log10("value").alias("log10"),
                         safe_sqrt("value").alias("sqrt"))


def point_hypot_of(points: DataFrame) -> DataFrame:
    return points.select("point_id", "X", "Y", safe_hypot("X", "Y").alias("hypot"))


def scientific_functions_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The math program: side output ``literal_functions``; returns the hypotenuse of every point."""
    output = output or scratch_folder(spark, "scientific-functions")
    write_parquet(literal_functions(spark), f"{output}/literal_functions")
    return point_hypot_of(_points(spark, folder))
