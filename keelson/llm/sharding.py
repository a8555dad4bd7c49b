"""Shards of nearly equal size through a fixed number of virtual slots.

A record's hash decides its slot for good. A small map says which shard holds a slot; only this map
changes when shards are added, removed or rebalanced, so few records move. Maps are stored as numbered
versions, and files written under an older version stay readable with it.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.session import stored_table

# Slots are many times the shards, so that a shard's size can be set finely, and few enough for one map.
N_SLOTS = 8192
# A record's share of a file beyond its text.
RECORD_BYTES = 8
# Shards may be this much above their mean size before slots move.
TOLERANCE = 0.01


def slot_of(*columns: str, n_slots: int = N_SLOTS) -> Column:
    """The virtual slot of a record, from the columns that identify it."""
    return F.pmod(F.xxhash64(*columns), F.lit(n_slots)).cast("int")


def assign_slots(loads: Sequence[int], n_shards: int, current: Sequence[int] | None = None) -> list[int]:
    """The shard of every slot, edited from the ``current`` one as little as equal sizes allow.

    Slots without a shard, or whose shard is gone, go to the emptiest shard, largest slots first. Then
    slots move from the fullest to the emptiest shard until all are within ``TOLERANCE`` of their mean,
    or no slot is small enough to help. Empty slots are spread evenly too.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    shards = [s if s is not None and s < n_shards else None for s in current or [None] * len(loads)]
    members: list[list[tuple[int, int]]] = [[] for _ in range(n_shards)]
    for slot, shard in enumerate(shards):
        if shard is not None:
            members[shard].append((loads[slot], slot))
    totals = [sum(load for load, _ in held) for held in members]
    emptiest = [(totals[s], len(members[s]), s) for s in range(n_shards)]
    heapq.heapify(emptiest)
    for slot in sorted((i for i, s in enumerate(shards) if s is None), key=lambda i: (-loads[i], i)):
        total, held, shard = heapq.heappop(emptiest)
        members[shard].append((loads[slot], slot))
        totals[shard] += loads[slot]
        heapq.heappush(emptiest, (total + loads[slot], held + 1, shard))
    mean = sum(loads) / n_shards
    while max(totals) > mean * (1 + TOLERANCE):
        full, empty = totals.index(max(totals)), totals.index(min(totals))
        # A slot of at most half the difference never overshoots, so every move brings the two closer.
        fitting = [m for m in members[full] if 0 < m[0] <= (totals[full] - totals[empty]) / 2]
        if not fitting:
            break
        moved = max(fitting)
        members[full].remove(moved)
        members[empty].append(moved)
        totals[full] -= moved[0]
        totals[empty] += moved[0]
    return [shard for _, shard in sorted((slot, shard) for shard, held in enumerate(members) for _, slot in held)]


def read_map(spark: SparkSession, folder: str, version: int) -> list[int]:
    """The shard of every slot in one version of the map."""
    rows = spark.read.parquet(f"{folder}/version={version}").orderBy("virtual_slot").collect()
    return [r.shard for r in rows]


def edit_map(spark: SparkSession, folder: str, loads: Sequence[int], n_shards: int, version: int = 0) -> list[int]:
    """Fit a version of the map (0: none yet) to new loads and shards, and store it as the next version.

    A version that exists is never overwritten.
    """
    shards = assign_slots(loads, n_shards, read_map(spark, folder, version) if version else None)
    rows = spark.createDataFrame(list(enumerate(shards)), "virtual_slot int, shard int")
    rows.coalesce(1).write.parquet(f"{folder}/version={version + 1}")
    return shards


def with_shards(records: DataFrame, shards: Sequence[int], *keys: str) -> DataFrame:
    """All records with their ``virtual_slot`` and ``shard``, which replace columns of those names.

    ``keys`` identify a record; those that equal another's in all of them share its slot.
    """
    kept = records.select([F.col(f"`{c}`") for c in records.columns if c not in ("shard", "virtual_slot")] + [
        slot_of(*keys, n_slots=len(shards)).alias("virtual_slot")])
    held_by = records.sparkSession.createDataFrame(list(enumerate(shards)), "virtual_slot int, shard int")
    return kept.join(F.broadcast(held_by), "virtual_slot")


def shard_documents(docs: DataFrame, n_shards: int, map_folder: str) -> DataFrame:
    """``doc_id, size, text_crc32, virtual_slot, shard, position`` of every document, shards being near equal in bytes.

    ``size`` is the UTF-8 length of ``text`` plus ``RECORD_BYTES``. ``position`` numbers the documents of
    a shard from 0 by slot and id. The first version of the slot map is written to ``map_folder``. A null
    text counts as empty; rows that repeat each get a position of their own, in the same slot. Other
    columns are ignored. One scan reads the texts; all later steps see a few bytes for each document.
    """
    text = F.coalesce("text", F.lit(""))
    sized = stored_table(docs.select(
        "doc_id", (F.octet_length(text) + RECORD_BYTES).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        slot_of("doc_id", "text").alias("virtual_slot")), "document-sizes")
    loads, counts = [0] * N_SLOTS, [0] * N_SLOTS
    for r in sized.groupBy("virtual_slot").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect():
        loads[r.virtual_slot], counts[r.virtual_slot] = r.size, r.n
    shards = edit_map(docs.sparkSession, map_folder, loads, n_shards)
    used, offsets = [0] * n_shards, []
    for shard, count in zip(shards, counts):
        offsets.append(used[shard])
        used[shard] += count
    places = docs.sparkSession.createDataFrame(list(zip(range(N_SLOTS), shards, offsets)),
                                               "virtual_slot int, shard int, before bigint")
    in_slot = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (sized.withColumn("place", F.row_number().over(in_slot)).join(F.broadcast(places), "virtual_slot")
            .select("doc_id", "size", "text_crc32", "virtual_slot", "shard", (F.col("before") + F.col("place") - 1).alias("position")))
