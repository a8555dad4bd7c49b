"""Near-duplicate documents by HyperMinHash, confirmed on full shingle sets.

Every set of five-word shingles becomes a sketch of registers. A register keeps, for the smallest
hash of its bucket, the number of leading zeros and ten bits after them. Bands of three registers
bring together the documents that may be alike; documents with equal sets are one before that.
Within a band, sketches with an estimated similarity far below the threshold part again. What
stays connected is a family, and only the members of a family compare their full sets.

Sets of a few shingles fill too few registers for this. They carry all their hashes instead, meet
others that share one of their lowest hashes (as alike sets must), and are compared exactly at once.

Groups are cut into blocks of bounded size, and every pair of blocks is compared in a task of its
own that returns no more links than it has members. No pair is given up on account of a group's
size; the work for a family of many different, alike texts grows with the pairs of its blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.shingles import mix, shingle_hashes, text_buffer
from keelson.operators.graph_algorithms import weak_components
from keelson.session import reliable_checkpoint, stored_table

SIMILARITY_PERCENT = 75
BANDS = 32
BAND_REGISTERS = 3
REGISTERS = BANDS * BAND_REGISTERS
MANTISSA_BITS = 10
# Below the threshold by more than five standard deviations of an estimate from all registers.
ESTIMATE_MARGIN = 0.25
# Sets up to this size are compared by all their hashes, not by registers.
FEW_SHINGLES = 16
BLOCK_DOCUMENTS = 512
BLOCK_SHINGLES = 1_000_000
# Bits of the filter that leaves most texts without a family where they are: 4 MB at any scale.
FILTER_BITS = 1 << 25

_BAND_BYTES = 2 * BAND_REGISTERS
_ROWS_AT_ONCE = 512


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of every text; none for a text without words."""
    hashes, cuts = shingle_hashes(*text_buffer(texts))
    return [np.unique(hashes[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]


def sketch(shingles: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of sorted hashes; 0 marks an empty bucket."""
    registers = np.zeros(REGISTERS, dtype=np.uint16)
    if not len(shingles):
        return registers
    buckets = ((shingles >> np.uint64(32)) * np.uint64(REGISTERS) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], buckets[1:] != buckets[:-1]]))
    within = np.maximum(shingles[first] * np.uint64(REGISTERS), np.uint64(1))
    fraction, exponent = np.frexp(within.astype(np.float64))
    zeros = np.clip(64 - exponent, 0, 62)
    mantissa = np.minimum((fraction - 0.5) * (2 << MANTISSA_BITS), (1 << MANTISSA_BITS) - 1).astype(np.int64)
    registers[buckets[first]] = ((zeros + 1) << MANTISSA_BITS) | mantissa
    return registers


def _chance_agreement(sizes: np.ndarray, size: int) -> np.ndarray:
    """How often registers of unlike minima agree, for sets of these sizes."""
    steps = 2.0 ** -np.arange(0, 40)
    def odds(n):
        inside = np.exp(-np.multiply.outer(np.asarray(n) / REGISTERS, steps))
        return inside[..., 1:] - inside[..., :-1]
    return (odds(sizes) * odds(size)).sum(axis=-1) / (1 << MANTISSA_BITS)


def estimated_similarity(sketches: np.ndarray, sizes: np.ndarray, other: np.ndarray, size: int) -> np.ndarray:
    """Jaccard estimates of many sketches with one, less the agreement due to collisions."""
    used = (sketches > 0) | (other > 0)
    agreeing = ((sketches == other) & used).sum(axis=1) / np.maximum(used.sum(axis=1), 1)
    chance = _chance_agreement(sizes, size)
    return (agreeing - chance) / (1 - chance)


# ---------------------------------------------------------------------------
# Python on the executors


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_AT_ONCE):
            part = batch.slice(start, _ROWS_AT_ONCE)
            sets = shingle_sets(part.column("body"))
            keys = [(int(s.sum(dtype=np.uint64)), int(np.bitwise_xor.reduce(mix(s)))) for s in sets]
            low, high = (pa.array(np.array([k[i] for k in keys], np.uint64).view(np.int64)) for i in (0, 1))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), low, high,
                 pa.array([sketch(s).tobytes() for s in sets], pa.binary()),
                 pa.array([s.view(np.int64) if len(s) <= FEW_SHINGLES else None for s in sets], pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "k1", "k2", "registers", "hashes"])


def _by_group(handle: Callable[[pa.Table], tuple[list, list]]):
    """Apply ``handle`` to the rows of each ``block``, which arrive together; returns its links."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        def links(tables):
            pairs = [handle(t) for t in tables]
            a, b = ([x for p in pairs for x in p[i]] for i in (0, 1))
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["src", "dst"])
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table])
            if not table.num_rows:
                continue
            block = table.column("block").to_numpy()
            cuts = [0, *(np.flatnonzero(block[1:] != block[:-1]) + 1).tolist()]
            rest = table.slice(cuts[-1])
            yield links(table.slice(a, b - a) for a, b in zip(cuts, cuts[1:]))
        if rest is not None:
            yield links([rest])
    return run


def _joined(linked: np.ndarray, ids: np.ndarray) -> tuple[list, list]:
    """One link per member of each connected part of a symmetric matrix, to the part's smallest id."""
    sources, targets, open_rows = [], [], np.ones(len(ids), bool)
    for start in range(len(ids)):
        if not open_rows[start]:
            continue
        part, frontier = np.zeros(len(ids), bool), np.zeros(len(ids), bool)
        frontier[start] = True
        while frontier.any():
            part |= frontier
            frontier = linked[frontier].any(axis=0) & ~part
        open_rows &= ~part
        members = ids[part]
        root = members.min()
        sources += members[members != root].tolist()
        targets += [int(root)] * int((members != root).sum())
    return sources, targets


def _alike_sketches(percent: int):
    """Links by estimate, and by all hashes between two sets that carry them."""
    def handle(table: pa.Table) -> tuple[list, list]:
        if table.num_rows < 2:
            return [], []
        ids, sizes = table.column("doc_id").to_numpy(), table.column("n_shingles").to_numpy()
        registers = np.frombuffer(b"".join(table.column("registers").to_pylist()), np.uint16).reshape(len(ids), REGISTERS)
        least = percent / 100 - ESTIMATE_MARGIN
        linked = np.stack([estimated_similarity(registers, sizes, registers[i], sizes[i]) >= least for i in range(len(ids))])
        few = np.flatnonzero(sizes <= FEW_SHINGLES)
        if len(few):
            sets = [np.array(hashes, np.int64) for hashes in table.column("hashes").take(few).to_pylist()]
            linked[np.ix_(few, few)] = similar_sets(sets, percent)
        return _joined(linked, ids)
    return handle


def _alike_sets(percent: int):
    def handle(table: pa.Table) -> tuple[list, list]:
        if table.num_rows < 2:
            return [], []
        sets = shingle_sets(table.column("body").combine_chunks())
        return _joined(similar_sets(sets, percent), table.column("doc_id").to_numpy())
    return handle


def similar_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Matrix of the pairs of sets with ``100 * intersection >= percent * union``, counted exactly."""
    sizes = np.array([len(s) for s in sets], dtype=np.float64)
    owners = np.repeat(np.arange(len(sets)), sizes.astype(np.int64))
    _, place, found = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = found > 1
    column = np.cumsum(shared) - 1
    keep = shared[place]
    owners, columns = owners[keep], column[place[keep]]
    order = np.argsort(columns, kind="stable")
    owners, columns = owners[order], columns[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float64)
    for start in range(0, int(shared.sum()), 2048):
        a, b = np.searchsorted(columns, [start, start + 2048])
        part = np.zeros((len(sets), 2048), dtype=np.float32)
        part[owners[a:b], columns[a:b] - start] = 1
        common += part @ part.T
    return (100 * common >= percent * (sizes[:, None] + sizes - common)) & (common > 0)


# ---------------------------------------------------------------------------


def _paired_blocks(members: DataFrame, group: str, blocks: str) -> DataFrame:
    """Repeat each member for every pair of blocks that its own block is in; ``block`` names the pair."""
    own = F.pmod(F.xxhash64("doc_id"), F.col(blocks))
    return (members.withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(blocks) - 1)))
            .withColumn("block", F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other"))))


def _families(sets: DataFrame, percent: int) -> DataFrame:
    """Links between sketches that share a band and are estimated to be alike."""
    bands = sets.select("doc_id", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.substring(F.col("registers"), i * _BAND_BYTES + 1, F.lit(_BAND_BYTES)))))
    filled = bands.where(F.col("col") != F.lit(bytes(_BAND_BYTES))).select("doc_id", F.xxhash64("pos", "col").alias("band"))
    # Two sets with the share s in common differ in too few hashes not to have one of these lowest ones in common.
    n_lowest = F.col("n_shingles") - F.ceil(F.col("n_shingles") * percent / 100) + 1
    lowest = F.slice("hashes", F.lit(1), n_lowest.cast("int"))
    filled = filled.unionByName(sets.where("hashes is not null").select("doc_id", F.explode(lowest).alias("band")))
    shared = stored_table(filled.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "shared-bands")
    members = filled.join(shared, "band").withColumn("blocks", F.ceil(F.col("n") / BLOCK_DOCUMENTS))
    placed = _paired_blocks(members, "band", "blocks").select("doc_id", "block").join(sets, "doc_id")
    together = placed.select("block", "doc_id", "n_shingles", "registers", "hashes").repartition("block").sortWithinPartitions("block")
    return together.mapInArrow(_by_group(_alike_sketches(percent)), "src bigint, dst bigint").distinct()


def _possible_members(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Rows of ``texts`` whose id may be in ``members``, and all that are, found without a shuffle.

    The ids set bits in a bitmap of fixed size, which is sent out; two ids can share a bit, so the
    members still have to be joined. A bitmap that fills up costs time, never a row.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS)) + 1
    bitmap = members.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    place = F.bitmap_bit_position(slot).cast("int")
    byte = F.conv(F.hex(F.substring(F.col("bits"), F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, place % 8) == 1
    return texts.join(F.broadcast(bitmap), F.bitmap_bucket_number(slot) == F.col("part")).where(is_set).select(texts.columns)


def _confirmed_links(texts: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between documents whose full shingle sets are alike."""
    links = reliable_checkpoint(_families(sets, percent))
    ids = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    family = reliable_checkpoint(weak_components(ids, links).select(F.col("id").alias("doc_id"), "component").join(
        sets.select("doc_id", "n_shingles"), "doc_id"))
    sizes = stored_table(family.groupBy("component").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_DOCUMENTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks")), "family-sizes")
    placed = _paired_blocks(family.join(sizes, "component"), "component", "blocks").select("doc_id", "block")
    together = placed.join(_possible_members(texts, family), "doc_id").repartition("block").sortWithinPartitions("block")
    return together.mapInArrow(_by_group(_alike_sets(percent)), "src bigint, dst bigint").distinct()


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                    percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Two documents are linked if their sets of five-word shingles have at least ``percent`` of their
    union in common; ``component_id`` is the smallest id that links reach, and the document with
    that id is kept. Null, empty and blank texts have no shingles and no links. Rows with the same
    id count as one document. A row without an id is kept, has no component and links to nothing.
    Other columns are ignored; an empty table gives an empty result.
    """
    texts = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("body"))
    sketches = reliable_checkpoint(texts.mapInArrow(
        _sketched, "doc_id bigint, n_shingles bigint, k1 bigint, k2 bigint, registers binary, hashes array<bigint>"))
    linkable = sketches.where("n_shingles > 0 and doc_id is not null")
    first = linkable.groupBy("k1", "k2").agg(F.min("doc_id").alias("first_id"))
    sets = reliable_checkpoint(
        linkable.groupBy("k1", "k2").agg(F.min(F.struct("doc_id", "n_shingles", "registers", "hashes")).alias("s")).select("s.*")
        .dropDuplicates(["doc_id"]))
    links = reliable_checkpoint(_confirmed_links(texts, sets, percent))
    ids = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    parts = weak_components(ids, links).withColumnRenamed("id", "first_id")
    groups = stored_table(first.join(parts, "first_id", "left"), "set-groups")
    linked = sketches.select("doc_id", "n_shingles", "k1", "k2").join(groups, ["k1", "k2"], "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "first_id", "doc_id")).otherwise(F.col("doc_id"))
    return linked.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
