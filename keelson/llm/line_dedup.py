"""Removal of lines that many documents share, through sharded minimal perfect hashes.

The distinct line hashes are dealt into shards. Each shard's minimal perfect hash gives every line
its own slot in two compact arrays, a fingerprint and the number of documents that hold the line.
Documents send their line hashes to the shards and probe the arrays there; no table of lines is
joined. A frequent line's probes are spread over several copies of its shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.rows import packed_row, schema_beside_row
from keelson.llm.shingles import mix
from keelson.session import reliable_checkpoint

MIN_DOCUMENTS = 10
SHARD_LINES = 1 << 16
# Probes of a shard that one copy of its arrays answers; shards with frequent lines get more copies.
COPY_PROBES = 1 << 20

_WHITE = b"\t\n\x0b\x0c\r "
_MAX_COUNT = np.iinfo(np.uint16).max


def line_key(line: bytes) -> bytes:
    """What makes two lines the same: no outer white space, A-Z in lower case."""
    return line.strip(_WHITE).lower()


def _line_hashes(text: str | None) -> np.ndarray:
    """Signed 64-bit hash of every line of a text; lines with an empty key have the hash 0."""
    keys = map(line_key, (text or "").encode().split(b"\n"))
    return np.fromiter((xxhash.xxh3_64_intdigest(k) or 1 if k else 0 for k in keys), np.uint64).view(np.int64)


# ---------------------------------------------------------------------------
# Minimal perfect hash of one shard: at every level the keys that are alone in their slot of a bit
# array stay, the others go on to the next level. A key's index is the number of bits set before
# its own over all levels.


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    step = np.uint64(0x9E3779B97F4A7C15 * (level + 1) % 2**64)
    return (mix(keys + step) % np.uint64(size)).astype(np.int64)


def build_shard(hashes: np.ndarray, counts: np.ndarray) -> bytes:
    """Pack distinct line hashes and their document counts into one shard."""
    keys, levels, left = hashes.view(np.uint64), [], hashes.view(np.uint64)
    while len(left):
        slots = _slots(left, len(levels), 2 * len(left))
        taken = np.bincount(slots, minlength=2 * len(left))
        levels.append(taken == 1)
        left = left[taken[slots] != 1]
    bits = np.concatenate(levels) if levels else np.zeros(0, bool)
    shard = Shard([len(x) for x in levels], bits, None, None)
    index = shard.index(keys)
    prints, numbers = np.zeros(len(keys), np.uint16), np.zeros(len(keys), np.uint16)
    prints[index] = _fingerprints(keys)
    numbers[index] = np.minimum(counts, _MAX_COUNT)
    header = np.array([len(levels), len(keys), *shard.sizes], dtype=np.int64)
    return header.tobytes() + prints.tobytes() + numbers.tobytes() + np.packbits(bits).tobytes()


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys ^ np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(48)).astype(np.uint16)


class Shard:
    """One shard in memory; ``document_counts`` answers for whole arrays of hashes."""

    def __init__(self, sizes: list[int], bits: np.ndarray, prints: np.ndarray | None, counts: np.ndarray | None):
        self.sizes, self.bits, self.prints, self.counts = sizes, bits, prints, counts
        self.ranks = np.cumsum(bits) - 1

    @classmethod
    def unpack(cls, packed: bytes) -> Shard:
        n_levels, n_keys = np.frombuffer(packed, np.int64, 2)
        sizes = np.frombuffer(packed, np.int64, n_levels, 16)
        at = 16 + 8 * int(n_levels)
        prints = np.frombuffer(packed, np.uint16, n_keys, at)
        counts = np.frombuffer(packed, np.uint16, n_keys, at + 2 * int(n_keys))
        bits = np.unpackbits(np.frombuffer(packed, np.uint8, offset=at + 4 * int(n_keys)), count=int(sizes.sum()))
        return cls(sizes.tolist(), bits.astype(bool), prints, counts)

    def index(self, keys: np.ndarray) -> np.ndarray:
        """Slot of every key in the arrays, -1 for keys that no level holds."""
        out, open_rows, start = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = start + _slots(keys[open_rows], level, size)
            hit = self.bits[at]
            out[open_rows[hit]] = self.ranks[at[hit]]
            open_rows, start = open_rows[~hit], start + size
        return out

    def document_counts(self, hashes: np.ndarray) -> np.ndarray:
        """Documents that hold each line; 0 where the fingerprint shows a stranger."""
        keys = hashes.view(np.uint64)
        index = self.index(keys)
        known = index >= 0
        known[known] = self.prints[index[known]] == _fingerprints(keys[known])
        return np.where(known, self.counts[np.maximum(index, 0)] if len(self.counts) else 0, 0)


# ---------------------------------------------------------------------------


def _shard_number(n_shards: int):
    return F.pmod(F.shiftright("line", 20), F.lit(n_shards)).cast("int")


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lines = [np.unique(_line_hashes(t)) for t in batch.column(0).to_pylist()]
        found, counts = np.unique(np.concatenate(lines) if lines else np.zeros(0, np.int64), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts)], ["line", "n"])


def _built(key: tuple, lines: pa.Table) -> pa.Table:
    packed = build_shard(lines.column("line").to_numpy().astype(np.int64), lines.column("n").to_numpy())
    return pa.table({"shard": pa.array([key[0].as_py()], pa.int32()), "arrays": pa.array([packed], pa.binary())})


def line_index(texts: DataFrame) -> tuple[DataFrame, int]:
    """(``shard, arrays, copies`` over every distinct line of the column ``body``, number of shards)."""
    counts = reliable_checkpoint(
        texts.select("body").mapInArrow(_partial_counts, "line bigint, n bigint")
        .where("line != 0").groupBy("line").agg(F.sum("n").alias("n")))
    n_shards = counts.count() // SHARD_LINES + 1
    placed = counts.withColumn("shard", _shard_number(n_shards))
    copies = placed.groupBy("shard").agg(F.ceil(F.sum("n") / COPY_PROBES).cast("int").alias("copies"))
    shards = placed.groupBy("shard").applyInArrow(_built, "shard int, arrays binary")
    return reliable_checkpoint(shards.join(copies, "shard")), n_shards


def _probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct line hashes of every document with the document's key."""
    for batch in batches:
        lines = [np.unique(_line_hashes(t)) for t in batch.column("body").to_pylist()]
        sizes = [len(x) for x in lines]
        columns = [pa.array(np.repeat(batch.column(c).to_numpy(zero_copy_only=False), sizes)) for c in ("k1", "k2")]
        yield pa.RecordBatch.from_arrays(
            [*columns, pa.array(np.concatenate(lines) if lines else np.zeros(0, np.int64))], ["k1", "k2", "line"])


def _frequent(min_documents: int):
    """Probe the arrays of each shard, which come before its lines; keep the frequent lines."""
    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None
        for batch in batches:
            arrays, keep = batch.column("arrays"), np.zeros(batch.num_rows, bool)
            lines = batch.column("line").fill_null(0).to_numpy(zero_copy_only=False)
            heads = np.flatnonzero(arrays.is_valid().to_numpy(zero_copy_only=False))
            for start, stop in zip([-1, *heads], [*heads, batch.num_rows]):
                if start >= 0:
                    shard = Shard.unpack(arrays[int(start)].as_py())
                if stop > start + 1:
                    keep[start + 1:stop] = shard.document_counts(lines[start + 1:stop]) >= min_documents
            yield batch.select(["k1", "k2", "line"]).filter(pa.array(keep))
    return probe


def _without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, totals, dropped = [], [], []
        for text, lines in zip(batch.column("body").to_pylist(), batch.column("lines").to_pylist()):
            parts = (text or "").split("\n")
            if lines:
                gone = np.isin(_line_hashes(text), np.array(lines, np.int64))
                texts.append("\n".join(p for p, g in zip(parts, gone) if not g))
                dropped.append(int(gone.sum()))
            else:
                texts.append(text or "")
                dropped.append(0)
            totals.append(len(parts))
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(texts, pa.string()), pa.array(totals, pa.int64()), pa.array(dropped, pa.int64())],
            ["row", "body", "n_lines", "n_dropped"])


def drop_shared_lines(docs: DataFrame, text: str = "text", min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Remove every line that at least ``min_documents`` documents hold, in all of them.

    Lines are compared without outer white space and with A-Z in lower case; lines without other
    characters always stay. All rows and columns of ``docs`` stay, with the remaining lines in
    ``text`` and the counts ``n_lines`` (before) and ``n_dropped``, which replace columns of those
    names. A null text counts as one empty line and comes back empty. Rows that repeat count as
    documents of their own. ``min_documents`` may be up to 65,535.
    """
    if not 1 <= min_documents <= _MAX_COUNT:
        raise ValueError(f"min_documents must be between 1 and {_MAX_COUNT}")
    rows = docs.select(packed_row([c for c in docs.columns if c != text]), F.col(text).alias("body"))
    rows = rows.withColumns({"k1": F.xxhash64("body"), "k2": F.xxhash64(F.lit(1), "row", "body")})
    index, n_shards = line_index(rows)
    probes = rows.select("k1", "k2", "body").mapInArrow(_probes, "k1 bigint, k2 bigint, line bigint").where("line != 0")
    heads = index.select("shard", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"), "arrays")
    # A row for each shard, of which there is one for every SHARD_LINES distinct lines.
    asked = probes.withColumn("shard", _shard_number(n_shards)).join(index.select("shard", "copies"), "shard")
    copy = F.pmod("k2", F.col("copies")).cast("int").alias("copy")
    dealt = (heads.unionByName(asked.select("shard", copy, "k1", "k2", "line"), allowMissingColumns=True)
             .repartition("shard", "copy").sortWithinPartitions("shard", "copy", F.col("arrays").isNull()))
    found = dealt.mapInArrow(_frequent(min_documents), "k1 bigint, k2 bigint, line bigint")
    per_document = found.groupBy("k1", "k2").agg(F.collect_set("line").alias("lines"))
    cleaned = rows.join(per_document, ["k1", "k2"], "left").select("row", "body", "lines").mapInArrow(
        _without_lines, schema_beside_row(rows, "body string, n_lines bigint, n_dropped bigint"))
    added = ("n_lines", "n_dropped")
    return cleaned.select(*[F.col("body").alias(c) if c == text else F.col("row")[c].alias(c)
                            for c in docs.columns if c not in added], *added)
