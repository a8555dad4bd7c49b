"""Mixing sources to target weights by iterative proportional fitting.

The tokens of every combination of source, language and topic are counted. Raking multiplies the
counts by one factor for each source, language and topic until the weighted totals have the target
shares; documents are then sampled with probabilities in proportion to their combination's weight.

Every source and language has a target of its own, however small it is. Counts, factors and weights are
tables that Spark joins in each round, so a corpus may have as many of them as it likes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.rows import packed_row, schema_beside_row
from keelson.llm.shingles import mix, text_buffer, word_hashes
from keelson.session import stored_table

OTHER = "other"
KINDS = ("source", "lang", "topic")
TOPIC_BITS = 3
TOPICS = tuple(f"words-{i}" for i in range(1 << TOPIC_BITS))
# Targets that are not given are the shares found, to this power.
TEMPER = 0.8
# Share of the tokens that may lie in combinations too rare to reach their full weight.
RARE_SHARE = 0.01
# Raking ends once no total is further than this from its target, or after so many rounds.
TOLERANCE = 1e-3
MAX_ROUNDS = 20
_ROWS_AT_ONCE = 256


@dataclass(frozen=True)
class Targets:
    """Share of the tokens for each named category; what is left goes to the others of its kind."""

    source: dict[str, float]
    lang: dict[str, float]
    topic: dict[str, float]

    def of(self, kind: str) -> dict[str, float]:
        named = getattr(self, kind)
        if any(v < 0 for v in named.values()) or sum(named.values()) > 1 + 1e-9:
            raise ValueError(f"target shares of {kind} must not be negative and sum to 1 at most")
        return {**named, OTHER: named.get(OTHER, max(0.0, 1 - sum(named.values())))}


def topics_and_sizes(texts: pa.Array) -> tuple[list[str], np.ndarray]:
    """A topic and the number of words of every text.

    Each distinct word votes for one side of a few random divisions of the vocabulary; the sides
    that win name the topic, so texts with much the same words share it.
    """
    words, first = word_hashes(*text_buffer(texts))
    names = []
    for start, stop in zip(first[:-1], first[1:]):
        votes = mix(np.unique(words[start:stop]))
        sides = [int((votes >> np.uint64(bit) & np.uint64(1)).sum() * 2 > len(votes)) for bit in range(TOPIC_BITS)]
        names.append(TOPICS[sum(side << bit for bit, side in enumerate(sides))])
    return names, np.diff(first)


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_AT_ONCE):
            part = batch.slice(start, _ROWS_AT_ONCE)
            names, sizes = topics_and_sizes(part.column("body"))
            yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(names, pa.string()), pa.array(sizes, pa.int64())],
                                             ["row", "topic", "n_tokens"])


def tempered_shares(cells: DataFrame, kind: str) -> DataFrame:
    """``kind, share``: the share of the tokens in each category, drawn toward the others by ``TEMPER``."""
    return cells.groupBy(kind).agg(F.pow(F.sum("n"), F.lit(TEMPER)).alias("share"))


def raked(cells: DataFrame, shares: dict[str, DataFrame]) -> DataFrame:
    """The combinations ``source, lang, topic, n`` with a ``weight`` by which their totals meet the target shares.

    ``shares`` has a table ``kind, share`` for each kind; shares need not add up to 1. Categories without
    tokens pass their share on to the others of their kind. If the targets can't all be met because
    combinations are missing, the weights of the last round stand.
    """
    total = cells.agg(F.sum("n")).first()[0] or 0
    factors = {}
    for kind in KINDS:
        present = cells.select(kind).distinct().join(shares[kind], kind, "left").select(kind, F.coalesce("share", F.lit(0.0)).alias("share"))
        whole = present.agg(F.sum("share")).first()[0]
        wanted = F.col("share") / whole if whole else F.lit(1.0)
        factors[kind] = stored_table(present.select(kind, (wanted * total).alias("wanted"), F.lit(1.0).alias(f"{kind}_factor")), "factors")

    def weighted(kinds: list[str]) -> DataFrame:
        rows = cells.withColumn("weight", F.lit(1.0))
        for kind in kinds:
            rows = rows.join(factors[kind].drop("wanted"), kind).withColumn("weight", F.col("weight") * F.col(f"{kind}_factor"))
        return rows.select(*KINDS, "n", "weight")
    for _ in range(MAX_ROUNDS):
        moved = 0.0
        for kind in KINDS:
            reached = weighted([k for k in KINDS if k != kind]).groupBy(kind).agg(F.sum(F.col("n") * F.col("weight")).alias("reached"))
            factor = F.coalesce(F.try_divide("wanted", "reached"), F.lit(0.0))
            factors[kind] = stored_table(factors[kind].join(reached, kind).select(
                kind, "wanted", factor.alias(f"{kind}_factor"), F.abs(F.col(f"{kind}_factor") - factor).alias("moved"), factor.alias("size")), "factors")
            moved = max(moved, factors[kind].agg(F.max(F.try_divide("moved", "size"))).first()[0] or 0.0)
            factors[kind] = factors[kind].drop("moved", "size")
        if moved <= TOLERANCE:
            break
    return weighted(list(KINDS))


def full_weight(weights: DataFrame) -> float:
    """The weight that all but the rarest combinations stay below, to a hundredth; they are sampled in proportion to it."""
    steps = weights.where("weight > 0").groupBy(F.floor(F.ln("weight") * 100).alias("step")).agg(
        F.sum("n").alias("n"), F.max("weight").alias("weight")).orderBy("step").collect()
    left = (1 - RARE_SHARE) * sum(r.n for r in steps)
    for r in steps:
        left -= r.n
        if left <= 0:
            return r.weight
    return 1.0


def mix_sources(docs: DataFrame, targets: Targets | None = None, text: str = "text", seed: int = 0) -> DataFrame:
    """Add ``topic, n_tokens, weight, probability, sampled`` to every row of ``docs``.

    ``docs`` has ``doc_id, source, lang`` and the text. Without ``targets`` every category has the share
    of ``tempered_shares``. ``weight`` is the raking weight of the row's combination;
    ``probability`` is in proportion to it, as large as lets the expected tokens of the sample keep
    the target shares. ``sampled`` follows from a hash of ``doc_id``: a row has the same luck in
    every run, and rows with one id share it. Null sources and languages are one category, ``other``, and
    so are those that given ``targets`` don't name. Combinations without tokens, as of empty texts, have weight and probability 1. Columns of
    ``docs`` with the added names are replaced.
    """
    rows = docs.select(packed_row(docs.columns), F.col(text).alias("body"))
    described = rows.mapInArrow(_described, schema_beside_row(rows, "topic string, n_tokens bigint"))
    category = {"source": F.col("row.source"), "lang": F.col("row.lang"), "topic": F.col("topic")}
    if targets:
        category = {k: F.when(c.isin([n for n in targets.of(k) if n != OTHER]), c) for k, c in category.items()}
    described = described.select("row", "n_tokens", F.col("topic").alias("own_topic"), *[
        F.coalesce(c, F.lit(OTHER)).alias(k) for k, c in category.items()])
    cells = stored_table(described.groupBy(*KINDS).agg(F.sum("n_tokens").alias("n")).where("n > 0"), "token-counts")
    shares = {k: docs.sparkSession.createDataFrame(list(targets.of(k).items()), f"{k} string, share double") if targets
              else tempered_shares(cells, k) for k in KINDS}
    weights = stored_table(raked(cells, shares), "weights")
    odds = F.least(F.col("weight") / full_weight(weights), F.lit(1.0))
    luck = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("row.doc_id")), 11) / float(1 << 53)
    added = ("topic", "n_tokens", "weight", "probability", "sampled")
    return (described.join(weights.drop("n").withColumn("probability", odds), list(KINDS), "left")
            .withColumns({"weight": F.coalesce("weight", F.lit(1.0)), "probability": F.coalesce("probability", F.lit(1.0))})
            .select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in added], F.col("own_topic").alias("topic"),
                    "n_tokens", "weight", "probability", (luck < F.col("probability")).alias("sampled")))
