"""Exact de-duplication by deterministic block naming.

Every text is cut into fixed-size blocks. Equal blocks get the same integer name and different
blocks different ones; then adjacent names are paired and the pairs named in turn, until each
text has a single name. Two texts have the same name exactly when they are equal, so no hash
decides on its own: a signature only groups candidate blocks, and each group is checked to hold
one block text before its signature counts as a name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.session import reliable_checkpoint, stored_table

BLOCK_CHARS = 4096
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised(text):
    """The text with every run of white space turned into one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def _blocks(text):
    cut = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK_CHARS}}}"), F.lit(0))
    return F.when(text == "", F.array(F.lit(""))).otherwise(cut)


def _signature(block, seed: int):
    """128 bits that stand for a block until they are proven to stand for it alone."""
    return F.struct(F.xxhash64(F.lit(seed), block).alias("a"), F.xxhash64(F.lit(~seed), block).alias("b"))


def _numbered(keys: DataFrame) -> DataFrame:
    """Distinct keys in sorted order with one integer ``name`` each, fixed by a checkpoint."""
    return reliable_checkpoint(keys.orderBy(*keys.columns).withColumn("name", F.monotonically_increasing_id()))


def _block_names(texts: DataFrame, seed: int) -> DataFrame | None:
    """``a, b, name`` of every distinct block, or None if a signature stood for two blocks."""
    blocks = texts.select(F.explode(_blocks(F.col("body"))).alias("block"))
    groups = (blocks.select(_signature(F.col("block"), seed).alias("s"), "block").select("s.a", "s.b", "block")
              .groupBy("a", "b").agg(F.min("block").alias("low"), F.max("block").alias("high")))
    checked = reliable_checkpoint(groups.select("a", "b", (F.col("low") != F.col("high")).alias("clash")))
    if not checked.where("clash").isEmpty():
        return None
    return _numbered(checked.select("a", "b"))


def _text_names(signed: DataFrame, names: DataFrame) -> DataFrame:
    """Name the texts of ``signed`` (``row`` and their block signatures ``s``) in pairwise steps.

    Equal texts get the same (``level``, ``name``), different ones another. Texts of one block are
    named after the first step and leave; each further step halves the names of the others.
    """
    level = reliable_checkpoint(
        signed.select("row", F.size("s").alias("n"), F.posexplode("s").alias("pos", "s"))
        .select("row", "n", "pos", "s.a", "s.b").join(names, ["a", "b"]).select("row", "n", "pos", "name"))
    done = []
    while True:
        done.append(level.where("n = 1").select("row", F.lit(len(done)).alias("level"), "name"))
        rest = level.where("n > 1")
        if rest.isEmpty():
            return reduce(DataFrame.unionByName, done)
        even = F.col("pos") % 2 == 0
        pairs = reliable_checkpoint(
            rest.groupBy("row", F.expr("pos div 2").cast("int").alias("pos"))
            .agg(F.expr("cast((max(n) + 1) div 2 as int)").alias("n"), F.max(F.when(even, F.col("name"))).alias("a"),
                 F.coalesce(F.max(F.when(~even, F.col("name"))), F.lit(-1)).alias("b")))
        names = _numbered(pairs.select("a", "b").distinct())
        level = reliable_checkpoint(pairs.join(names, ["a", "b"]).select("row", "n", "pos", "name"))


def exact_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per document with the document that stays for its text.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. Of texts that are equal after
    turning runs of white space into one space, the row with the smallest id stays; a null text
    equals an empty one. Rows without an id come after all others, and of rows with the same id
    and text exactly one is kept. Other columns of ``docs`` are ignored, and an empty table gives
    an empty result.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), normalised(F.col(text)).alias("body"))
    seed = 0
    while (names := _block_names(texts, seed)) is None:
        seed += 1
    rows = reliable_checkpoint(texts.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.sha2("body", 256).alias("text_sha256"),
        F.transform(_blocks(F.col("body")), lambda b: _signature(b, seed)).alias("s")))
    known = reliable_checkpoint(
        rows.select("row", "doc_id", "text_sha256").join(_text_names(rows.select("row", "s"), names), "row"))
    groups = stored_table(known.groupBy("level", "name").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first"),
        F.count("*").alias("group_size")), "text-groups")
    return known.join(groups, ["level", "name"]).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256")
