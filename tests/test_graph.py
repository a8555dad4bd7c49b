"""Follower-graph reports against plain SQL, a small hand-checked graph and brute force."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from keelson.operators import graph as g
from keelson.operators import graph_algorithms as ga
from keelson.plans import follower, report_sql
from tests.compare import duckdb_rows

SQL_CASES = [
    ("follower_graph_vertices", False), ("follower_graph_counts", False), ("follower_triplets", False),
    ("follower_in_degrees", False), ("follower_out_degrees", False), ("follower_degrees", False),
    ("strong_follow_edges", False), ("adult_follower_subgraph", False), ("oldest_follower", False),
    ("oldest_followee", False), ("followed_people_own_age", False), ("weak_components", False),
    ("strong_components", False), ("component_sizes", True), ("component_counts", False),
    ("component_members", False), ("follower_triangles", False), ("follower_message_degrees", False),
]


# The small example graph: (src, dst, weight); src follows dst.
SMALL_EDGES = [(1, 2, 5), (1, 3, 1), (3, 2, 5), (2, 4, 12), (4, 5, 4), (5, 6, 2), (6, 7, 2), (7, 4, 5), (6, 4, 4)]
SMALL_AGES = {1: 18, 2: 17, 3: 15, 4: 12, 5: 15, 6: 10, 7: 854}


@pytest.fixture(scope="module")
def small(spark):
    v = spark.createDataFrame([(i, f"p{i}", a) for i, a in SMALL_AGES.items()], "id long, name string, age int")
    e = spark.createDataFrame(SMALL_EDGES, "src long, dst long, attr int")
    return g.build_graph(v, e, follower.DEFAULT_VERTEX)


def _as_dict(df, key="id"):
    return {r[0]: r[1] for r in df.select(key, df.columns[1]).collect()}


def test_small_graph_degrees_and_messages(small):
    assert _as_dict(g.in_degrees(small.edges)) == {2: 2, 3: 1, 4: 3, 5: 1, 6: 1, 7: 1}
    assert _as_dict(g.out_degrees(small.edges)) == {1: 2, 2: 1, 3: 1, 4: 1, 5: 1, 6: 2, 7: 1}
    assert _as_dict(g.degrees(small.edges)) == {1: 2, 2: 3, 3: 2, 4: 4, 5: 2, 6: 3, 7: 2}
    oldest = g.aggregate_messages(small, "dst", F.col("src_age"), F.max, "m", src_columns=("age",))
    assert _as_dict(oldest) == {2: 18, 3: 18, 4: 854, 5: 12, 6: 15, 7: 10}
    followee = g.aggregate_messages(small, "src", F.col("dst_age"), F.max, "m", dst_columns=("age",))
    assert _as_dict(followee) == {1: 17, 2: 12, 3: 17, 4: 15, 5: 10, 6: 854, 7: 12}
    kept = g.filter_edges(small, F.col("attr") > 4).edges
    assert sorted((r.src, r.dst) for r in kept.collect()) == [(1, 2), (2, 4), (3, 2), (7, 4)]
    adults = g.filter_vertices(small, F.col("age") > 21)
    assert [r.id for r in adults.vertices.collect()] == [7]
    assert adults.edges.count() == 0


def test_small_graph_components_triangles_and_rank(small):
    ids = small.vertices.select("id")
    assert set(_as_dict(ga.weak_components(ids, small.edges)).values()) == {1}
    assert _as_dict(ga.strong_components(ids, small.edges)) == {1: 1, 2: 2, 3: 3, 4: 4, 5: 4, 6: 4, 7: 4}
    assert _as_dict(ga.triangle_counts(ids, small.edges)) == {1: 1, 2: 1, 3: 1, 4: 2, 5: 1, 6: 2, 7: 1}
    ranks = _as_dict(ga.pagerank(ids, small.edges, tol=0.1, reset_prob=0.15))
    expected = {1: 0.15, 2: 0.34125, 3: 0.21375, 4: 0.895991, 5: 0.732675, 6: 0.772774, 7: 0.478429}
    for k, v in expected.items():
        assert ranks[k] == pytest.approx(v, abs=1e-6)


def test_unknown_endpoint_gets_defaults_and_null_age_stays(spark):
    v = spark.createDataFrame([(1, "a", None), (2, "b", 30)], "id long, name string, age int")
    e = spark.createDataFrame([(1, 2, 1), (2, 9, 1)], "src long, dst long, attr int")
    got = {r.id: (r.name, r.age) for r in g.build_graph(v, e, follower.DEFAULT_VERTEX).vertices.collect()}
    assert got == {1: ("a", None), 2: ("b", 30), 9: ("NA", 0)}


def test_degenerate_graphs(spark):
    empty = spark.createDataFrame([], "src long, dst long, attr int")
    ids = spark.createDataFrame([(5,), (6,)], "id long")
    assert _as_dict(ga.weak_components(ids, empty)) == {5: 5, 6: 6}
    assert _as_dict(ga.strong_components(ids, empty)) == {5: 5, 6: 6}
    assert _as_dict(ga.pagerank(ids, empty)) == {5: 0.15, 6: 0.15}
    assert _as_dict(ga.triangle_counts(ids, empty)) == {5: 0, 6: 0}
    # Self-loop, parallel edges and a two-way pair add no triangle.
    odd = spark.createDataFrame([(1, 1, 1), (1, 2, 1), (1, 2, 3), (2, 1, 1), (2, 3, 1)], "src long, dst long, attr int")
    ids3 = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    assert _as_dict(ga.triangle_counts(ids3, odd)) == {1: 0, 2: 0, 3: 0}
    assert _as_dict(g.degrees(odd)) == {1: 5, 2: 4, 3: 1}


def test_long_chain_and_joined_cycles(spark):
    n = 60
    chain = [(i, i + 1, 1) for i in range(1, n)]
    cycles = [(100, 101, 1), (101, 102, 1), (102, 100, 1), (200, 201, 1), (201, 200, 1), (102, 200, 1)]
    e = spark.createDataFrame(chain + cycles, "src long, dst long, attr int")
    ids = g.endpoint_ids(e)
    weak = _as_dict(ga.weak_components(ids, e))
    assert all(weak[i] == 1 for i in range(1, n + 1))
    assert {weak[i] for i in (100, 101, 102, 200, 201)} == {100}
    strong = _as_dict(ga.strong_components(ids, e))
    assert all(strong[i] == i for i in range(1, n + 1))
    assert [strong[i] for i in (100, 101, 102, 200, 201)] == [100, 100, 100, 200, 200]


def _brute_pagerank(vertices, edges, tol=0.1, reset=0.15):
    out = defaultdict(int)
    for s, _ in edges:
        out[s] += 1
    rank = {v: reset for v in vertices}
    delta = {v: reset for v in vertices}
    fresh = set(vertices)
    while True:
        incoming = defaultdict(float)
        for s, d in edges:
            if s in fresh and delta[s] > tol:
                incoming[d] += delta[s] / out[s]
        if not incoming:
            return rank
        fresh = set(incoming)
        for v, x in incoming.items():
            delta[v] = (1 - reset) * x
            rank[v] += delta[v]


def test_pagerank_matches_brute_force(spark, data_root):
    folder = f"{data_root}/odd"
    _, verts = duckdb_rows(folder, report_sql("follower_graph_vertices"))
    _, edges = duckdb_rows(folder, "SELECT src, dst FROM follows")
    expected = _brute_pagerank([v[0] for v in verts], edges)
    got = _as_dict(follower.follower_pagerank(spark, folder))
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, rel=1e-9, abs=1e-9)
    order = follower.follower_rank_order(spark, folder).orderBy("position").collect()
    want = sorted(got.items(), key=lambda kv: (-kv[1], kv[0]))
    assert [r.id for r in order] == [k for k, _ in want]
    assert [r.position for r in order] == list(range(1, len(want) + 1))


def test_a_long_path_and_a_long_ring_have_exact_strong_components(spark):
    n = 100_000
    path = spark.range(n - 1).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    ring = spark.range(n).select((F.col("id") + n).alias("src"), ((F.col("id") + 1) % n + n).alias("dst"))
    found = ga.strong_components(spark.range(2 * n), path.unionByName(ring))
    wrong = found.where(F.col("component") != F.when(F.col("id") < n, F.col("id")).otherwise(n))
    assert found.count() == 2 * n and wrong.isEmpty()


def test_chains_between_components_stay_apart_and_chains_within_join(spark):
    edges = spark.createDataFrame(
        [(5, 6), (6, 5), (6, 7), (7, 8), (8, 9), (9, 10), (10, 9), (9, 2), (2, 1), (1, 9), (20, 21), (21, 20)],
        "src long, dst long")
    ids = g.endpoint_ids(edges)
    assert _as_dict(ga.strong_components(ids, edges, few_arcs=0)) == {
        5: 5, 6: 5, 7: 7, 8: 8, 9: 1, 10: 1, 1: 1, 2: 1, 20: 20, 21: 20}


def _checkpoints(monkeypatch):
    """Count the tables that the graph algorithms write."""
    written = []
    for name in ("reliable_checkpoint", "stored_table"):
        original = getattr(ga, name)
        monkeypatch.setattr(ga, name, lambda *args, _original=original: written.append(1) or _original(*args))
    return written


def test_a_long_path_of_mutual_follows_takes_few_rounds(spark, monkeypatch):
    n, written = 10_000, _checkpoints(monkeypatch)
    there = spark.range(1, n).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    back = there.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    found = ga.strong_components(spark.range(1, n + 1), there.unionByName(back), few_arcs=0)
    assert found.count() == n and found.where("component <> 1").isEmpty()
    assert len(written) < 100


@pytest.mark.parametrize("few_arcs", [0, ga.FEW_ARCS])
def test_strong_components_equal_brute_force_on_random_graphs(spark, few_arcs):
    rng = random.Random(4)
    edges, expected = [], {}
    for graph in range(12):
        ids = [100 * graph + i for i in range(14)]
        own = [(rng.choice(ids), rng.choice(ids)) for _ in range(rng.randint(8, 34))]
        own += [(b, a) for a, b in own if rng.random() < 0.25]
        reach = {i: {i} for i in ids}
        for _ in ids:
            for a, b in own:
                reach[a] |= reach[b]
        expected |= {i: min(j for j in reach[i] if i in reach[j]) for i in ids}
        edges += own
    ids = spark.createDataFrame([(i,) for i in expected], "id long")
    assert _as_dict(ga.strong_components(ids, spark.createDataFrame(edges, "src long, dst long"), few_arcs)) == expected


def test_edges_of_a_hot_source_are_spread_and_ranks_stay(spark):
    edges = [(0, i) for i in range(1, 4000)] + [(i, 0) for i in range(1, 300)] + [(i, i + 1) for i in range(1, 3000)]
    table = spark.createDataFrame(edges, "src long, dst long")
    shares, parts = ga._rank_shares(table, part_edges=200)
    per_task = [r["count"] for r in shares.groupBy(F.spark_partition_id()).count().collect()]
    assert max(per_task) < 2 * len(edges) / len(per_task) and _as_dict(parts)[0] == 20
    expected = _brute_pagerank(range(4000), edges)
    got = _as_dict(ga.pagerank(spark.range(4000), table, part_edges=200))
    assert got == pytest.approx(expected, rel=1e-9)


def _brute_suggestions(edges, k=10):
    ahead = defaultdict(set)
    for a, b in edges:
        if a != b:
            ahead[a].add(b)
    rows = set()
    for a, followed in list(ahead.items()):
        shared = defaultdict(int)
        for b in followed:
            for c in ahead.get(b, ()):
                if c != a and c not in followed:
                    shared[c] += 1
        best = sorted(shared.items(), key=lambda item: (-item[1], item[0]))[:k]
        rows |= {(a, i + 1, c, n) for i, (c, n) in enumerate(best)}
    return rows


@pytest.mark.parametrize("n_hubs", [0, 3, 8])
def test_follow_suggestions_through_hubs_equal_brute_force(spark, n_hubs):
    rng = random.Random(7)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(900)]
    edges += [(rng.randrange(300), 290 + rng.randrange(6)) for _ in range(700)]
    edges += [(290 + rng.randrange(6), rng.randrange(300)) for _ in range(500)]
    found = follower.follow_suggestions_of(spark.createDataFrame(edges, "src long, dst long"), n_hubs=n_hubs, list_length=4)
    rows = [tuple(row) for row in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == _brute_suggestions(edges)


def test_a_hub_with_a_billion_paths_is_not_walked(spark):
    n = 40_000
    fans = spark.range(1, n + 1).select(F.col("id").alias("src"), F.lit(0).cast("long").alias("dst"))
    followed = spark.range(n + 1, 2 * n + 1).select(F.lit(0).cast("long").alias("src"), F.col("id").alias("dst"))
    found = follower.follow_suggestions_of(fans.unionByName(followed))
    right = (F.col("candidate") == n + F.col("position")) & (F.col("n_shared") == 1)
    assert found.agg(F.count("*"), F.count_if(right), F.countDistinct("id")).first() == (10 * n, 10 * n, n)


def test_a_giant_component_is_found_before_its_layers_are_peeled(spark):
    rng = random.Random(9)
    edges = [(i, rng.randrange(3000)) for i in range(3000) for _ in range(5)] + [(i, 0) for i in range(0, 3000, 7)]
    table = spark.createDataFrame(sorted({(a, b) for a, b in edges if a != b}), "src long, dst long")
    searched = _as_dict(ga.strong_components(spark.range(3000), table))
    giant = {i for i, component in searched.items() if component == 0}
    core = _as_dict(ga._core(table))
    assert set(core) < giant and len(core) > 0.9 * len(giant) > 2000
    assert _as_dict(ga.strong_components(spark.range(3000), table, few_arcs=0)) == searched


def test_weak_and_strong_components_share_one_search_for_the_core(spark, monkeypatch):
    """A giant component with followers, people it follows, and a group apart, all made up for the test."""
    rng = random.Random(5)
    edges = [(rng.randrange(10, 310), rng.randrange(10, 310)) for _ in range(900)]
    edges += [(1, 10), (2, 1), (10, 3), (3, 4), (4, 3), (900, 901), (901, 902), (902, 900), (902, 903)]
    table, ids = spark.createDataFrame(edges, "src long, dst long"), spark.range(1, 910)
    searches, search = [], ga._core
    monkeypatch.setattr(ga, "_core", lambda arcs: searches.append(1) or search(arcs))
    weak, strong = ga.weak_and_strong_components(ids, table, few_arcs=100)
    assert len(searches) == 1
    assert _as_dict(weak) == _as_dict(ga.weak_components(ids, table))
    assert _as_dict(strong) == _as_dict(ga.strong_components(ids, table, few_arcs=10_000))
    assert _as_dict(weak)[10] == 1 and _as_dict(weak)[903] == 900
