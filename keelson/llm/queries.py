"""The corpus operators applied to the tables of one folder; each takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm import (
    bpe, exact_dedup, fingerprints, line_dedup, mixing, near_dedup, page_text, personal_data, quality, sharding, url_filter,
)
from keelson.session import read_table, scratch_folder


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays of all with the same text."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mail and IP addresses, card and phone numbers and bank accounts in every document."""
    return personal_data.personal_data_report(read_table(spark, folder, "documents"))


def judged_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its url; labels carry the id of the page they judge."""
    labels = read_table(spark, folder, "labels").select(F.col("doc_id").alias("page_id"), F.col("quality").alias("good"))
    return url_filter.filter_urls(read_table(spark, folder, "pages"), labels)


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that at least ten documents hold are dropped from all of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.drop_shared_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited form and with the next document."""
    return fingerprints.compare_with_edits(read_table(spark, folder, "documents"))


def tokenised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every text as token ids and back, with digests of both."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return bpe.tokenise(docs, bpe.word_tokenizer_path()).select(
        "doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to, and whether it stays."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones."""
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    return quality.quality_report(read_table(spark, folder, "documents"), labels)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Sampling weight and decision for every document, so that the corpus has its target shares."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "lang", "text")
    return mixing.mix_sources(docs).drop("text")


def main_text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page, without what surrounds it."""
    return page_text.extract_main_text(read_table(spark, folder, "pages"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document and its position there, for 24 shards of near equal size."""
    placed = sharding.shard_documents(read_table(spark, folder, "documents"), 24, scratch_folder(spark, "shard-map"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("position").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
