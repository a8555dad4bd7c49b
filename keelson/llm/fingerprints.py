"""Document fingerprints: one-permutation MinHash with optimal densification and few bits a bin.

Every five-word shingle is hashed once. The hash's upper bits choose a bin, which keeps its
smallest hash; an empty bin takes over the value of the full bin that comes first in the empty
bin's own random order. Of each value only four bits are stored, and the chance that unlike values
agree in them is taken out of the estimate.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.rows import packed_row, schema_beside_row
from keelson.llm.shingles import mix, shingle_hashes, text_buffer

BINS = 512
BITS = 4
_BIN_SHIFT = np.uint64(64 - 9)
_BIN_STEPS = np.arange(BINS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
_ROWS_AT_ONCE = 256


_orders: dict[int, np.ndarray] = {}


def _borrowing_order() -> np.ndarray:
    """For every bin a random priority of every other bin, the same everywhere; made once a process."""
    if BINS not in _orders:
        places = mix(np.arange(BINS * BINS, dtype=np.uint64)) >> np.uint64(40)
        _orders[BINS] = places.astype(np.uint32).reshape(BINS, BINS)
    return _orders[BINS]


def fingerprints(texts: pa.Array) -> np.ndarray:
    """One row of ``BINS`` values per text; texts without words have only the value 255."""
    hashes, cuts = shingle_hashes(*text_buffer(texts))
    out = np.full((len(cuts) - 1, BINS), 255, dtype=np.uint8)
    for row, (start, stop) in enumerate(zip(cuts[:-1], cuts[1:])):
        if start == stop:
            continue
        ordered = np.sort(hashes[start:stop])
        bins = (ordered >> _BIN_SHIFT).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], bins[1:] != bins[:-1]]))
        full = bins[first]
        smallest = np.zeros(BINS, dtype=np.uint64)
        smallest[full] = ordered[first]
        if len(full) < BINS:
            empty = np.setdiff1d(np.arange(BINS), full, assume_unique=True)
            smallest[empty] = smallest[full[_borrowing_order()[np.ix_(empty, full)].argmin(axis=1)]]
        # A borrowed hash gives other bits in every bin, so few shingles don't agree by one chance.
        out[row] = mix(smallest + _BIN_STEPS) & np.uint64((1 << BITS) - 1)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of the shingle sets behind two arrays of fingerprints, row by row."""
    chance = 2.0 ** -BITS
    agreeing = (a == b).mean(axis=1)
    estimate = np.clip((agreeing - chance) / (1 - chance), 0, 1)
    return np.where((a[:, 0] == 255) | (b[:, 0] == 255), (a[:, 0] == b[:, 0]).astype(float), estimate)


def packed(prints: np.ndarray) -> list[str]:
    """Two values a byte, as base64 text; empty for a text without words."""
    pairs = (prints[:, ::2] << BITS) | (prints[:, 1::2] & ((1 << BITS) - 1))
    return [base64.b64encode(p.tobytes()).decode() if first != 255 else "" for p, first in zip(pairs, prints[:, 0])]


def unpacked(fingerprint: str) -> np.ndarray:
    """The values of one stored fingerprint."""
    if not fingerprint:
        return np.full(BINS, 255, np.uint8)
    pairs = np.frombuffer(base64.b64decode(fingerprint), np.uint8)
    return np.stack([pairs >> BITS, pairs & ((1 << BITS) - 1)], axis=1).ravel()


def _fingerprinted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_AT_ONCE):
            part = batch.slice(start, _ROWS_AT_ONCE)
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), pa.array(packed(fingerprints(part.column("body"))), pa.string())], ["row", "fingerprint"])


def add_fingerprints(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``fingerprint`` to every row, replacing a column of that name; null counts as empty."""
    rows = docs.select(packed_row(docs.columns), F.col(text).alias("body"))
    return rows.mapInArrow(_fingerprinted, schema_beside_row(rows, "fingerprint string")).select(
        *[F.col("row")[c].alias(c) for c in docs.columns if c != "fingerprint"], "fingerprint")


# ---------------------------------------------------------------------------
# Comparison of every document with an edited form of itself and with the next document.


def edited_text(text: str, following: str) -> str:
    """``text`` with its last third replaced by as many first code points of ``following``."""
    size = len(text) // 3
    return text[:len(text) - size] + following[:size]


def _with_next(docs: DataFrame) -> DataFrame:
    """Rows in sections of descending id, each ended by a copy of the next section's first row.

    Columns ``section, ahead, id, doc_id, body``; the last section is followed by the first. Only
    the section bounds, one per partition, pass through the driver; texts are shuffled once.
    """
    lowest = -(2 ** 63)
    rows = docs.select(F.coalesce("doc_id", F.lit(lowest)).alias("id"), "doc_id", F.coalesce("text", F.lit("")).alias("body"))
    n = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = rows.agg(F.percentile_approx("id", [i / n for i in range(1, n)], 100 * n)).first()[0] or []
    edges = np.unique(np.array(bounds, dtype=np.int64))

    @F.pandas_udf("int")
    def section(ids):
        return ids.__class__(len(edges) - np.searchsorted(edges, ids.to_numpy()))

    heads = {r["section"]: r["head"] for r in rows.select(section("id").alias("section"), "id").groupBy("section").agg(
        F.max("id").alias("head")).collect()}
    order = sorted(heads)
    before = dict(zip(order, order[-1:] + order[:-1]))
    table = docs.sparkSession.createDataFrame(
        [(heads[s], before[s]) for s in order], "head bigint, before int") if order else None
    placed = rows.withColumn("section", section("id")).withColumn("ahead", F.lit(False))
    if table is None:
        return placed
    copies = rows.join(F.broadcast(table), rows["id"] == table["head"]).select(
        "id", "doc_id", "body", F.col("before").alias("section"), F.lit(True).alias("ahead"))
    return placed.unionByName(copies).repartition(n, "section").sortWithinPartitions(
        "section", "ahead", F.col("id").desc(), F.xxhash64("body"))


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    held = None
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_AT_ONCE):
            part = batch.slice(start, _ROWS_AT_ONCE)
            rows = list(zip(*(part.column(c).to_pylist() for c in ("section", "ahead", "doc_id", "body")),
                            fingerprints(part.column("body"))))
            rows = rows if held is None else [held, *rows]
            held = rows[-1]
            pairs = [(a, b) for a, b in zip(rows, rows[1:]) if not a[1] and a[0] == b[0]]
            if not pairs:
                continue
            edited = [edited_text(a[3], b[3]) for a, b in pairs]
            own, following = np.stack([a[4] for a, _ in pairs]), np.stack([b[4] for _, b in pairs])
            changed = fingerprints(pa.array(edited, pa.large_string()))
            yield pa.RecordBatch.from_arrays([
                pa.array([a[2] for a, _ in pairs], pa.int64()), pa.array([len(a[3]) for a, _ in pairs], pa.int64()),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]), pa.array(packed(own)),
                pa.array(packed(changed)), pa.array(likeness(own, changed)), pa.array(likeness(own, following))], names)


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited form of it, and compare it with both neighbours.

    The edited text has its last third replaced by the beginning of the next document in descending
    ``doc_id`` (after the last, the first). Returns ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next``, the likenesses from 0 to 1. Null texts count as
    empty; two empty texts are alike. Rows without an id come last, rows with the same id follow
    each other in the order of a text hash.
    """
    return _with_next(docs.select("doc_id", "text")).mapInArrow(_compared, (
        "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"))
