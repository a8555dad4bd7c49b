"""Corpus preparation: from raw documents to token ids, in five stages.

Each stage is a function of (spark, docs, folder) that returns a DataFrame. ``run`` writes what a
stage returns as Parquet to the shared checkpoint folder and gives it to the next one, so a lost
executor costs no more than the stage that it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm import bpe, line_dedup, mixing, near_dedup, quality
from keelson.session import read_table, scratch_folder


def reject_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier finds good."""
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    return quality.keep_good(docs, labels)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents without the lines that at least ten of them hold; ``n_chars`` is counted anew."""
    cleaned = line_dedup.drop_shared_lines(docs).withColumn("n_chars", F.length("text").cast("bigint"))
    return cleaned.select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies; of rows with one id, all or none."""
    gone = near_dedup.near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A sample in which sources, languages and topics have their target shares."""
    return mixing.mix_sources(docs).where("sampled").select(*docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packed token ids of every document, with the text that they decode to."""
    return bpe.tokenise(docs.select("doc_id", "lang", "source", "text"), bpe.word_tokenizer_path()).drop("text")


STAGES = [
    ("quality", reject_low_quality),
    ("shared lines", drop_shared_lines),
    ("near copies", drop_near_copies),
    ("mixing", mix_sources),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = scratch_folder(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
