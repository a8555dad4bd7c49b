"""The passenger list: frequencies, contingency tables, age brackets and a survival tree.

The classification indexes Gender by frequency over all rows, drops rows
with a gap in the seven analysed columns, splits them 90/10 by a seeded hash
of the passenger id (stable under any partitioning) and fits a depth-5 gini
tree with ``pyspark.ml``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import (
    DecisionTreeClassificationModel, DecisionTreeClassifier, GBTClassifier, LogisticRegression, RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.functions.columns import numeric_bucket
from keelson.operators import stats
from keelson.operators.ml import accuracy, assemble, frequency_index, index_strings, seeded_split_column, uniform_from_key
from keelson.operators.relational import positions, side_by_side
from keelson.session import read_table, scratch_folder, stored_table
from keelson.sources.files import read_csv_folder, write_parquet
from keelson.sources.records import PASSENGER, PASSENGER_ANALYSED

ANALYSED = [f.name for f in PASSENGER_ANALYSED.fields]
LABEL = "Survived"
FEATURES = ["Pclass", "GenderCat", "Age", "SibSp", "Parch", "Fare"]

# Tree and split settings of the classification program.
MAX_DEPTH = 5
MAX_BINS = 32
IMPURITY = "gini"
TEST_SHARE = 0.1
SPLIT_SEED = 17
TREE_SEED = 29
FOLDS = 5
LEVELS_A_BLOCK = 100_000


def _passengers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "passengers")


def age_bracket_of(passengers: DataFrame) -> DataFrame:
    return passengers.select("PassengerId", LABEL, numeric_bucket("Age", 10).alias("AgeBracket"))


def prepared_rows(passengers: DataFrame) -> DataFrame:
    """Gender indexed over all rows, then rows with a gap in the analysed columns dropped."""
    keep = ["PassengerId", *ANALYSED] if "PassengerId" in passengers.columns else ANALYSED
    indexed = index_strings(passengers.select(*keep), "Gender", "GenderCat")
    return stats.complete_rows(indexed, ANALYSED)


def split_rows(prepared: DataFrame, key: str = "PassengerId") -> DataFrame:
    return prepared.withColumn("part", seeded_split_column(SPLIT_SEED, TEST_SHARE, key))


def fit_tree(train: DataFrame) -> DecisionTreeClassificationModel:
    tree = DecisionTreeClassifier(featuresCol="features", labelCol=LABEL, impurity=IMPURITY, maxDepth=MAX_DEPTH,
                                  maxBins=MAX_BINS, seed=TREE_SEED)
    return tree.fit(assemble(train.withColumn(LABEL, F.col(LABEL).cast("double")), FEATURES))


def classifiers() -> dict:
    """The kinds of classifier that are compared, by name."""
    common = {"featuresCol": "features", "labelCol": LABEL}
    return {"decision_tree": DecisionTreeClassifier(**common, impurity=IMPURITY, maxDepth=MAX_DEPTH, maxBins=MAX_BINS, seed=TREE_SEED),
            "random_forest": RandomForestClassifier(**common, numTrees=20, maxDepth=MAX_DEPTH, seed=TREE_SEED),
            "boosted_trees": GBTClassifier(**common, maxIter=10, maxDepth=3, seed=TREE_SEED),
            "logistic_regression": LogisticRegression(**common)}


def ranking_quality(scored: DataFrame) -> DataFrame:
    """``model, n_rows, accuracy, auc`` of rows ``model, label, prediction, probability``.

    ``auc`` is the chance that a random row of label 1 has a higher probability than one of label 0, ties
    counting half. It follows from the number of rows at each probability, so no row meets another.
    """
    levels = scored.groupBy("model", "probability").agg(
        F.count("*").alias("n"), F.sum("label").alias("n_1"), F.count_if(F.col("label") == F.col("prediction")).alias("n_right"))
    placed = positions(levels, ["model", "probability"], "place").select("model", "place", "n", "n_1", "n_right")
    # Running counts are summed for blocks of levels first, so no task has to pass over all of them.
    block = F.floor(F.col("place") / LEVELS_A_BLOCK).alias("block")
    before = Window.partitionBy("model").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.groupBy("model", block).agg(F.sum(F.col("n") - F.col("n_1")).alias("in_block")).select(
        "model", "block", F.coalesce(F.sum("in_block").over(before), F.lit(0)).alias("below_block"))
    within = Window.partitionBy("model", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    zeros = F.col("n") - F.col("n_1")
    ranked = placed.withColumn("block", block).withColumn("below", F.coalesce(F.sum(zeros).over(within), F.lit(0))).join(blocks, ["model", "block"])
    wins = F.sum(F.col("n_1") * (F.col("below_block") + F.col("below") + zeros / 2))
    return ranked.groupBy("model").agg(
        F.sum("n").alias("n_rows"), (F.sum("n_right") / F.sum("n")).alias("accuracy"),
        F.try_divide(wins, (F.sum("n_1") * F.sum(zeros)).cast("double")).alias("auc"))


def tree_predictions_of(model: DecisionTreeClassificationModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(assemble(rows, FEATURES))
    return scored.select("PassengerId", LABEL, "prediction",
                         vector_to_array("probability")[1].alias("probability_1"))


def importances_of(spark: SparkSession, model: DecisionTreeClassificationModel) -> DataFrame:
    values = model.featureImportances.toArray()
    return spark.createDataFrame([(f, float(v)) for f, v in zip(FEATURES, values)],
                                 "feature string, importance double")


def rules_of(spark: SparkSession, model: DecisionTreeClassificationModel) -> DataFrame:
    """The learned splits and leaf classes, one line of the tree's description per row."""
    lines = model.toDebugString.splitlines()
    for i, name in enumerate(FEATURES):
        lines = [ln.replace(f"feature {i} ", f"{name} ") for ln in lines]
    return spark.createDataFrame([(i, ln) for i, ln in enumerate(lines)], "line int, rule string")


# ---------------------------------------------------------------------------
# Reports over a folder of tables.


def passengers_per_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Passengers per Gender as stored."""
    return _passengers(spark, folder).groupBy("Gender").count()


def survival_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Full-grid contingency table of Survived against Gender."""
    return stats.crosstab_long(_passengers(spark, folder), LABEL, "Gender", "n")


def age_bracket(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-year age bracket of each passenger, truncated toward zero."""
    return age_bracket_of(_passengers(spark, folder))


def passenger_missing_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows before and after dropping gaps in the seven analysed columns."""
    return stats.missing_row_audit(_passengers(spark, folder), ANALYSED)


def gender_index(spark: SparkSession, folder: str) -> DataFrame:
    """Each non-null Gender with its count and frequency index."""
    return frequency_index(_passengers(spark, folder), "Gender", "GenderCat")


def passenger_random_split(spark: SparkSession, folder: str) -> DataFrame:
    """Complete passengers with their seeded part, train or test."""
    complete = stats.complete_rows(_passengers(spark, folder), ANALYSED)
    return complete.select("PassengerId", seeded_split_column(SPLIT_SEED, TEST_SHARE, "PassengerId").alias("part"))


def survival_tree_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted survival and its probability for every held-out passenger."""
    rows = split_rows(prepared_rows(_passengers(spark, folder)))
    model = fit_tree(rows.where("part = 'train'"))
    return tree_predictions_of(model, rows.where("part = 'test'"))


def survival_tree_importances(spark: SparkSession, folder: str) -> DataFrame:
    """Each feature's share of the tree's impurity reduction."""
    rows = split_rows(prepared_rows(_passengers(spark, folder)))
    return importances_of(spark, fit_tree(rows.where("part = 'train'")))


def survival_tree_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The classification program: one row of counts, tree size and test accuracy.

    Side outputs under ``output``: ``rules`` (the learned splits and leaf
    classes) and ``importances``.
    """
    output = output or scratch_folder(spark, "survival-tree")
    passengers = _passengers(spark, folder)
    rows = split_rows(prepared_rows(passengers))
    train, test = rows.where("part = 'train'"), rows.where("part = 'test'")
    model = fit_tree(train)
    write_parquet(rules_of(spark, model), f"{output}/rules")
    write_parquet(importances_of(spark, model), f"{output}/importances")
    counts = rows.agg(F.count("*").alias("n_after"), F.count_if(F.col("part") == "train").alias("n_train"))
    test_acc = tree_predictions_of(model, test).agg(F.count("*").alias("n_test"), accuracy(LABEL).alias("accuracy"))
    n_before = passengers.agg(F.count("*").alias("n_before"))
    return side_by_side(n_before, counts, test_acc).select(
        "n_before", "n_after", "n_train", "n_test", F.lit(model.numNodes).cast("int").alias("num_nodes"), "accuracy")


def passenger_survival_tables_job(spark: SparkSession, csv_folder: str, output: str | None = None) -> DataFrame:
    """The passenger program over a folder of headed CSV files.

    Side outputs under ``output``: ``per_gender``, ``survival_by_gender`` and
    ``survival_by_siblings`` (full-grid crosstabs). Returns the occurring
    (Survived, AgeBracket) pairs with their counts.
    """
    spark_output = output or scratch_folder(spark, "passenger-tables")
    passengers = read_csv_folder(spark, csv_folder, PASSENGER_ANALYSED)
    write_parquet(passengers.groupBy("Gender").count(), f"{spark_output}/per_gender")
    write_parquet(stats.crosstab_long(passengers, LABEL, "Gender", "n"), f"{spark_output}/survival_by_gender")
    write_parquet(stats.crosstab_long(passengers, LABEL, "SibSp", "n"), f"{spark_output}/survival_by_siblings")
    bracketed = passengers.select(LABEL, numeric_bucket("Age", 10).alias("AgeBracket"))
    return stats.pair_counts(bracketed, LABEL, "AgeBracket", "n")


def passenger_folder_read(spark: SparkSession, csv_folder: str) -> DataFrame:
    """All CSV files of a passenger folder as one table of the seven analysed columns."""
    return read_csv_folder(spark, csv_folder, PASSENGER_ANALYSED)


def passenger_folder_merge_job(spark: SparkSession, csv_folder: str, output: str) -> DataFrame:
    """Merge a folder of passenger CSV files into one Parquet table at ``output``, replacing earlier output.

    The files may differ in the order of their columns or lack some; each is bound by its own header.
    """
    write_parquet(read_csv_folder(spark, csv_folder, PASSENGER, line_breaks=True), output)
    return spark.read.parquet(output)


def survival_model_comparison_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """``model, n_rows, accuracy, auc, best``: four kinds of classifier compared by five-fold cross-validation.

    Every complete passenger is predicted by models that were trained on the other folds. The kind with the
    highest auc is trained again on all of them and saved to ``<output>/model``.
    """
    output = output or scratch_folder(spark, "survival-models")
    prepared = prepared_rows(_passengers(spark, folder)).withColumn(LABEL, F.col(LABEL).cast("double"))
    fold = F.floor(uniform_from_key(SPLIT_SEED, "PassengerId") * FOLDS).cast("int")
    rows = assemble(prepared, FEATURES).select(LABEL, "features", fold.alias("fold")).persist()
    try:
        scored = []
        for name, classifier in classifiers().items():
            for k in range(FOLDS):
                model = classifier.fit(rows.where(F.col("fold") != k))
                scored.append(model.transform(rows.where(F.col("fold") == k)).select(
                    F.lit(name).alias("model"), F.col(LABEL).cast("int").alias("label"), F.col("prediction").cast("int").alias("prediction"),
                    vector_to_array("probability")[1].alias("probability")))
        found = ranking_quality(stored_table(reduce(DataFrame.unionByName, scored), "scored-passengers")).collect()
        best = min(found, key=lambda r: (-(r.auc or 0.0), r.model)).model
        classifiers()[best].fit(rows).write().overwrite().save(f"{output}/model")
    finally:
        rows.unpersist()
    return spark.createDataFrame([(*r, r.model == best) for r in found],
                                 "model string, n_rows bigint, accuracy double, auc double, best boolean")
