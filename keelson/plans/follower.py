"""The follower graph: people are vertices, ``follows`` rows are edges (src follows dst).

Every edge endpoint missing from ``people`` becomes a vertex named NA with
age 0. Repeated, parallel and self-loop edges are kept in the edge table;
each algorithm states how it treats them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.operators import graph as g
from keelson.operators import graph_algorithms as ga
from keelson.operators.relational import positions
from keelson.session import read_table, scratch_folder, stored_table
from keelson.sources.files import write_parquet

# Attributes given to vertices that appear only as edge endpoints.
DEFAULT_VERTEX = {"name": "NA", "age": 0}
PAGERANK_TOL = 0.1
RESET_PROB = 0.15
EDGE_WEIGHT_LIMIT = 4
ADULT_AGE = 21
# Busy people whose follows are shared by bits instead of path by path; each more may double the rankings.
N_HUBS = 8
# Longer lists of follows travel in several rows.
LIST_LENGTH = 1_000


def follower_graph(spark: SparkSession, folder: str) -> g.Graph:
    people = read_table(spark, folder, "people").select("id", "name", "age")
    follows = read_table(spark, folder, "follows").select("src", "dst", "attr")
    return g.build_graph(people, follows, DEFAULT_VERTEX)


def _ids(graph: g.Graph) -> DataFrame:
    return graph.vertices.select("id")


def follower_graph_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Vertex table: people plus default vertices for unknown endpoints."""
    return follower_graph(spark, folder).vertices


def follower_graph_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One row: number of vertices and of edges."""
    from keelson.operators.relational import side_by_side
    graph = follower_graph(spark, folder)
    return side_by_side(graph.vertices.agg(F.count("*").alias("n_vertices")),
                        graph.edges.agg(F.count("*").alias("n_edges")))


def follower_triplets(spark: SparkSession, folder: str) -> DataFrame:
    """Every edge with the name and age of both endpoints."""
    t = g.triplets(follower_graph(spark, folder), ["name", "age"])
    return t.select("src", "dst", "attr", "src_name", "src_age", "dst_name", "dst_age")


def follower_in_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming edges per id."""
    return g.in_degrees(read_table(spark, folder, "follows"))


def follower_out_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Outgoing edges per id."""
    return g.out_degrees(read_table(spark, folder, "follows"))


def follower_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """In plus out edges per id."""
    return g.degrees(read_table(spark, folder, "follows"))


def strong_follow_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Edges of weight above 4; the vertex set is unchanged."""
    sub = g.filter_edges(follower_graph(spark, folder), F.col("attr") > EDGE_WEIGHT_LIMIT)
    return sub.edges.select("src", "dst", "attr")


def adult_subgraph(spark: SparkSession, folder: str) -> g.Graph:
    return g.filter_vertices(follower_graph(spark, folder), F.col("age") > ADULT_AGE)


def adult_follower_subgraph(spark: SparkSession, folder: str) -> DataFrame:
    """Edges between two people older than 21."""
    return adult_subgraph(spark, folder).edges.select("src", "dst", "attr")


def oldest_follower(spark: SparkSession, folder: str) -> DataFrame:
    """Greatest age among each vertex's followers."""
    return g.aggregate_messages(follower_graph(spark, folder), "dst", F.col("src_age"), F.max,
                                "max_follower_age", src_columns=("age",))


def oldest_followee(spark: SparkSession, folder: str) -> DataFrame:
    """Greatest age among the vertices each vertex follows."""
    return g.aggregate_messages(follower_graph(spark, folder), "src", F.col("dst_age"), F.max,
                                "max_followee_age", dst_columns=("age",))


def followed_people_own_age(spark: SparkSession, folder: str) -> DataFrame:
    """Each followed vertex with its own age (the destination's age sent to the destination)."""
    graph = follower_graph(spark, folder)
    followed = graph.edges.select(F.col("dst").alias("id")).distinct()
    return followed.join(graph.vertices.select("id", F.col("age").alias("age_sent")), "id", "inner")


def _checkpointed_graph(spark: SparkSession, folder: str) -> g.Graph:
    """The ids and arcs alone; the arcs stay where they are stored already."""
    graph = follower_graph(spark, folder)
    return g.Graph(stored_table(_ids(graph), "people"), graph.edges.select("src", "dst"))


def weak_components(spark: SparkSession, folder: str) -> DataFrame:
    """Component of every vertex ignoring direction, labelled by its smallest id."""
    graph = _checkpointed_graph(spark, folder)
    return ga.weak_components(_ids(graph), graph.edges)


def strong_components(spark: SparkSession, folder: str) -> DataFrame:
    """Strongly connected component of every vertex, labelled by its smallest id."""
    graph = _checkpointed_graph(spark, folder)
    return ga.strong_components(_ids(graph), graph.edges)


def component_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of weak and of strong components."""
    from keelson.operators.relational import side_by_side
    graph = _checkpointed_graph(spark, folder)
    weak, strong = ga.weak_and_strong_components(_ids(graph), graph.edges)
    is_root = F.col("id") == F.col("component")
    return side_by_side(weak.agg(F.count_if(is_root).alias("n_weak")),
                        strong.agg(F.count_if(is_root).alias("n_strong")))


def component_members(spark: SparkSession, folder: str) -> DataFrame:
    """Ascending member ids of every weak and every strong component.

    A member list holds a whole component in one row; the ``id, component``
    tables of :func:`weak_components` and :func:`strong_components` are the
    form that scales to giant components.
    """
    graph = _checkpointed_graph(spark, folder)
    weak, strong = ga.weak_and_strong_components(_ids(graph), graph.edges)
    both = weak.withColumn("kind", F.lit("weak")).unionByName(strong.withColumn("kind", F.lit("strong")))
    return both.groupBy("kind", "component").agg(
        F.count("*").alias("size"), F.sort_array(F.collect_list("id")).alias("members"))


def component_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every weak component, largest first, ties by component id."""
    graph = _checkpointed_graph(spark, folder)
    weak = ga.weak_components(_ids(graph), graph.edges)
    return (weak.groupBy("component").agg(F.count("*").alias("size"))
            .orderBy(F.desc("size"), F.asc("component")))


def follower_triangles(spark: SparkSession, folder: str) -> DataFrame:
    """Triangles through every vertex, 0 included; direction ignored."""
    graph = _checkpointed_graph(spark, folder)
    return ga.triangle_counts(_ids(graph), graph.edges)


def follower_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of every vertex to tolerance 0.1 with reset probability 0.15."""
    graph = _checkpointed_graph(spark, folder)
    return ga.pagerank(_ids(graph), graph.edges, tol=PAGERANK_TOL, reset_prob=RESET_PROB)


def follower_rank_order(spark: SparkSession, folder: str) -> DataFrame:
    """Every vertex with its rank and position, 1 for the highest, ties by id."""
    ranks = follower_pagerank(spark, folder)
    return positions(ranks, [F.desc("rank"), F.asc("id")], "position").select("id", "rank", "position")


def follower_message_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """In- and out-degree of every vertex with an edge, counted by sending 1 along each edge.

    A second route to the degree reports: each edge sends 1 to its
    destination and 1 to its source and the messages are summed, so the two
    columns must equal the in- and out-degree tables (0 where a vertex has
    edges on one side only).
    """
    graph = follower_graph(spark, folder)
    ins = g.aggregate_messages(graph, "dst", F.lit(1), F.sum, "in_degree")
    outs = g.aggregate_messages(graph, "src", F.lit(1), F.sum, "out_degree")
    both = ins.join(outs, "id", "full_outer")
    return both.select("id", F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"),
                       F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"))


def follower_component_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Size of the largest weak and strong component and its share of all vertices."""
    graph = _checkpointed_graph(spark, folder)
    parts = dict(zip(("weak", "strong"), ga.weak_and_strong_components(_ids(graph), graph.edges)))
    rows = [labels.groupBy("component").agg(F.count("*").alias("size")).agg(
        F.coalesce(F.max("size"), F.lit(0)).cast("bigint").alias("largest_size"), F.sum("size").alias("n")).select(
        F.lit(kind).alias("kind"), "largest_size", (F.col("largest_size") / F.col("n")).alias("share"))
        for kind, labels in parts.items()]
    return rows[0].unionByName(rows[1])


def _hubs(arcs: DataFrame, n_hubs: int) -> list[int]:
    """Up to ``n_hubs`` people through whom more two-step paths lead than there are arcs, the busiest first."""
    followers = arcs.groupBy(F.col("dst").alias("id")).agg(F.count("*").alias("n_in"))
    followed = arcs.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("n_out"))
    paths = followers.join(followed, "id").select("id", (F.col("n_in") * F.col("n_out")).alias("paths"))
    busy = paths.where(F.col("paths") > arcs.count()).orderBy(F.desc("paths"), "id").limit(n_hubs)
    return [row.id for row in busy.collect()]


def _hub_bits(column: str, hubs: list[int]) -> Column:
    """The bit that stands for the hub in ``column``; 0 for everyone else."""
    bit = F.lit(0)
    for place, hub in enumerate(hubs):
        bit = F.when(F.col(column) == hub, 1 << place).otherwise(bit)
    return bit


def _hub_picks(people: DataFrame, known: DataFrame, k: int) -> DataFrame:
    """``id, hubs, candidate, fans``: for each person those whom most of their hubs follow.

    People who follow the same hubs have the same order of candidates. A person needs the first ``k`` of it
    that are neither followed already nor the person, so ``k + 1`` and one more for each follow are enough.
    """
    people = people.where("hubs <> 0").withColumn("needed", F.col("n_follows") + k + 1)
    groups = people.groupBy("hubs").agg(F.max("needed").alias("most"))
    alike = known.withColumn("place", F.row_number().over(Window.partitionBy("fans").orderBy("candidate")))
    shared = F.bit_count(F.col("hubs").bitwiseAND(F.col("fans")))
    kinds = groups.join(F.broadcast(known.select("fans").distinct()), shared > 0)
    order = Window.partitionBy("hubs").orderBy(shared.desc(), "candidate")
    ranked = stored_table(
        alike.join(F.broadcast(kinds), "fans").where("place <= most").withColumn("position", F.row_number().over(order))
        .where("position <= most").select("hubs", "position", "candidate", "fans"), "hub-picks")
    wanted = people.select("id", "hubs", F.explode(F.sequence(F.lit(1), F.col("needed").cast("int"))).alias("position"))
    return wanted.join(ranked, ["hubs", "position"]).select("id", "hubs", "candidate", "fans")


def _whole_people(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables that hold all rows of each of their people, from batches sorted by ``id``."""
    held = []
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column("id").to_numpy()
        cut = int(np.searchsorted(ids, ids[-1]))
        if held and (cut or held[-1].column("id")[-1].as_py() != ids[-1]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _best_candidates(k: int):
    """Count what each person's rows found and keep the ``k`` candidates shared most, ties by smaller id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for people in _whole_people(batches):
            ids, hubs, n, followed = (people.column(c).to_numpy() for c in ("id", "hubs", "n", "followed"))
            lists = people.column("found").combine_chunks()
            row = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy())
            candidates, fans = (part.to_numpy() for part in lists.flatten().flatten())
            names, codes = np.unique(candidates, return_inverse=True)
            owners, person = np.unique(ids, return_inverse=True)
            pair = person[row] * len(names) + codes
            order = np.argsort(pair, kind="stable")
            pair, row = pair[order], row[order]
            starts = np.flatnonzero(np.diff(pair, prepend=-1))
            shared = np.add.reduceat(n[row], starts, dtype=np.int64) + np.maximum.reduceat(
                np.bitwise_count(hubs[row] & fans[order]), starts)
            person, code = np.divmod(pair[starts], len(names))
            new = ~np.logical_or.reduceat(followed[row], starts) & (owners[person] != names[code])
            person, code, shared = person[new], code[new], shared[new]
            best = np.lexsort((code, -shared, person))
            position = np.arange(len(best)) - np.searchsorted(person, person) + 1  # people keep their places in the sort
            best, position = best[position <= k], position[position <= k]
            yield pa.RecordBatch.from_arrays(
                [pa.array(owners[person[best]]), pa.array(position, pa.int32()), pa.array(names[code[best]]), pa.array(shared[best])],
                ["id", "position", "candidate", "n_shared"])
    return run


def follow_suggestions_of(follows: DataFrame, k: int = 10, n_hubs: int = N_HUBS, list_length: int = LIST_LENGTH) -> DataFrame:
    """The ``k`` people whom most of those followed by a person follow, and the person doesn't yet.

    Everyone a person follows counts, however many followers they have. Most two-step paths lead through a few
    hubs, so these are not walked: each person has a bit for every hub that they follow (``hubs``) and that
    follows them (``fans``), and the bits in common are the hubs shared. Candidates that only hubs share come
    from one ranking for all people with the same hubs. All others are followed by someone else whom the person
    follows; those lists travel whole to the person, where they are counted.
    """
    arcs = stored_table(follows.select("src", "dst").where("src <> dst").distinct(), "follow-arcs")
    hubs = _hubs(arcs, n_hubs)
    people = stored_table(arcs.groupBy(F.col("src").alias("id")).agg(
        F.count("*").alias("n_follows"), F.bit_or(_hub_bits("dst", hubs)).alias("hubs")), "hubs-followed")
    known = stored_table(arcs.where(F.col("src").isin(hubs)).groupBy(F.col("dst").alias("candidate")).agg(
        F.bit_or(_hub_bits("src", hubs)).alias("fans")), "hub-fans")

    part = F.pmod(F.xxhash64("candidate"), F.ceil(F.col("n_follows") / list_length))
    lists = stored_table(
        arcs.where(~F.col("src").isin(hubs)).select(F.col("src").alias("via"), F.col("dst").alias("candidate"))
        .join(people.select(F.col("id").alias("via"), "n_follows"), "via").join(known, "candidate", "left")
        .groupBy("via", part.alias("part")).agg(F.collect_list(F.struct("candidate", F.coalesce("fans", F.lit(0)).alias("fans"))).alias("found"))
        .drop("part"), "follow-lists")
    through_others = (arcs.select(F.col("src").alias("id"), F.col("dst").alias("via")).join(lists, "via")
                      .join(people.select("id", "hubs"), "id").select("id", "hubs", "found", F.lit(1).alias("n"), F.lit(False).alias("followed")))
    through_hubs = _hub_picks(people, known, k).select(
        "id", "hubs", F.array(F.struct("candidate", "fans")).alias("found"), F.lit(0).alias("n"), F.lit(False).alias("followed"))
    already = arcs.select(F.col("src").alias("id"), F.lit(0).alias("hubs"), F.array(F.struct(
        F.col("dst").alias("candidate"), F.lit(0).alias("fans"))).alias("found"), F.lit(0).alias("n"), F.lit(True).alias("followed"))

    gathered = through_others.unionByName(through_hubs).unionByName(already)
    return gathered.repartition("id").sortWithinPartitions("id").mapInArrow(
        _best_candidates(k), "id bigint, position int, candidate bigint, n_shared bigint")


def follow_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Ten people whom each person might follow next."""
    return follow_suggestions_of(read_table(spark, folder, "follows"))


def steps_to_most_followed_of(follows: DataFrame, n_targets: int = 5) -> DataFrame:
    """``id, target, steps``: how many follows lead from each person to each of the most followed people."""
    arcs = follows.select("src", "dst").where("src <> dst").distinct()
    targets = (arcs.groupBy(F.col("dst").alias("target")).agg(F.count("*").alias("n"))
               .orderBy(F.desc("n"), "target").limit(n_targets).select("target"))
    return ga.steps_to(targets, arcs)


def steps_to_most_followed_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the steps to the five most followed people to ``<output>/steps`` and return them."""
    output = output or scratch_folder(spark, "follow-steps")
    write_parquet(steps_to_most_followed_of(read_table(spark, folder, "follows")), f"{output}/steps")
    return spark.read.parquet(f"{output}/steps")
