"""Shards of near equal size that move few records when their number changes."""

from __future__ import annotations

import random
import zlib

import pytest
from pyspark.sql import functions as F

from keelson.llm import sharding


def _totals(loads, shards, n):
    return [sum(load for load, s in zip(loads, shards) if s == shard) for shard in range(n)]


def test_rebalancing_keeps_sizes_equal_and_moves_little():
    rng = random.Random(2)
    loads = [rng.randint(0, 2000) for _ in range(4096)]
    first = sharding.assign_slots(loads, 24)
    assert max(_totals(loads, first, 24)) - min(_totals(loads, first, 24)) <= 2000
    for n in (25, 23, 24):
        edited = sharding.assign_slots(loads, n, first)
        totals = _totals(loads, edited, n)
        assert set(edited) == set(range(n)) and max(totals) <= 1.01 * sum(loads) / n + 1
        assert sum(a != b for a, b in zip(first, edited)) <= 4096 / 15
    assert sharding.assign_slots(loads, 24, first) == first


def test_shards_hold_every_document_once(spark, tmp_path):
    rng = random.Random(3)
    texts = [(i, "é" * rng.randint(0, 400)) for i in range(3000)] + [(7, "é"), (7, "é"), (None, None), (None, ""), (-1, None)]
    docs = spark.createDataFrame([(*t, "x", 1) for t in texts], "doc_id long, text string, shard string, `my-col` int")
    rows = sharding.shard_documents(docs, 5, str(tmp_path / "map")).collect()
    assert sorted((r.doc_id or 0, r.size, r.text_crc32) for r in rows) == sorted(
        (i or 0, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in texts)
    sizes = [sum(r.size for r in rows if r.shard == s) for s in range(5)]
    assert max(sizes) <= 1.01 * min(sizes)
    for shard in range(5):
        places = sorted(r.position for r in rows if r.shard == shard)
        assert places == list(range(len(places)))
    stored = sharding.read_map(spark, str(tmp_path / "map"), 1)
    assert all(stored[r.virtual_slot] == r.shard for r in rows)
    placed = sharding.with_shards(docs, stored, "doc_id", "text")
    assert sorted(placed.columns) == ["doc_id", "my-col", "shard", "text", "virtual_slot"]
    assert placed.groupBy("shard").count().orderBy("shard").collect() == [
        (s, sum(r.shard == s for r in rows)) for s in range(5)]


def test_map_versions_are_kept(spark, tmp_path):
    folder, loads = str(tmp_path), [5] * 100
    first = sharding.edit_map(spark, folder, loads, 2)
    second = sharding.edit_map(spark, folder, loads, 3, version=1)
    assert sharding.read_map(spark, folder, 1) == first and sharding.read_map(spark, folder, 2) == second
    with pytest.raises(Exception, match="(?i)exists"):
        sharding.edit_map(spark, folder, loads, 4, version=1)


def test_no_documents(spark, tmp_path):
    nothing = spark.range(0).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    assert sharding.shard_documents(nothing, 3, str(tmp_path / "map")).isEmpty()
