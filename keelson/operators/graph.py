"""Property graphs as two DataFrames, and their one-hop operators.

A graph is a vertex table ``(id, attributes...)`` with unique ids and an
edge table ``(src, dst, attributes...)`` in which repeated, parallel and
self-loop edges are all kept. One-hop operators (degrees, triplets,
subgraphs, message aggregation) are joins and partial aggregations: a hub
vertex receiving a large share of all messages costs one partial row per
map task. Edges meet their endpoints' attributes in plain joins to the stored
vertex table, which Spark splits where a hub crowds a partition.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Graph:
    """Vertex and edge tables of a directed property graph.

    ``known`` may hold the vertices with attributes of their own; all others
    then have those of ``defaults``.
    """

    vertices: DataFrame
    edges: DataFrame
    known: DataFrame | None = None
    defaults: dict = field(default_factory=dict)


def endpoint_ids(edges: DataFrame) -> DataFrame:
    """Distinct ids used as ``src`` or ``dst``."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def build_graph(vertices: DataFrame, edges: DataFrame, defaults: dict | None = None) -> Graph:
    """Complete the vertex table with every edge endpoint it lacks.

    Missing endpoints get the ``defaults`` attribute values (null for
    attributes not named); the attributes of known vertices, nulls included,
    are kept unchanged. Edges are kept as given.
    """
    defaults = defaults or {}
    missing = endpoint_ids(edges).join(vertices.select("id"), "id", "left_anti")
    filled = missing.select("id", *[
        F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name) for f in vertices.schema.fields if f.name != "id"])
    return Graph(vertices.unionByName(filled), edges, vertices, defaults)


def _with_endpoint(graph: Graph, edges: DataFrame, side: str, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """Add the attributes of every edge's ``src`` or ``dst`` as ``<side>_<attr>``."""
    table = graph.vertices if graph.known is None else graph.known
    found = table.select(F.col("id").alias(side), F.struct(*columns).alias("_found"))
    joined = edges.join(found, side, "inner" if graph.known is None else "left")
    kinds = table.schema
    return joined.select(*edges.columns, *[
        F.when(F.col("_found").isNotNull(), F.col("_found")[c])
        .otherwise(F.lit(graph.defaults.get(c)).cast(kinds[c].dataType)).alias(f"{side}_{c}") for c in columns])


def in_degrees(edges: DataFrame) -> DataFrame:
    """``id, in_degree`` for every id that is a ``dst``; repeats and self-loops count."""
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count("*").alias("in_degree"))


def out_degrees(edges: DataFrame) -> DataFrame:
    """``id, out_degree`` for every id that is a ``src``."""
    return edges.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("out_degree"))


def degrees(edges: DataFrame) -> DataFrame:
    """``id, degree``: in plus out; a self-loop counts twice."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return ends.groupBy("id").agg(F.count("*").alias("degree"))


def triplets(graph: Graph, vertex_columns: list[str]) -> DataFrame:
    """Every edge with ``src_<attr>`` and ``dst_<attr>`` columns from its two endpoints."""
    return _with_endpoint(graph, _with_endpoint(graph, graph.edges, "src", vertex_columns), "dst", vertex_columns)


def filter_edges(graph: Graph, predicate: Column) -> Graph:
    """Subgraph keeping the edges that satisfy ``predicate`` and every vertex."""
    return Graph(graph.vertices, graph.edges.where(predicate), graph.known, graph.defaults)


def filter_vertices(graph: Graph, predicate: Column) -> Graph:
    """Subgraph of the vertices satisfying ``predicate`` and the edges between two of them."""
    kept = graph.vertices.where(predicate)
    ids = kept.select("id")
    edges = (graph.edges
             .join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
             .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi"))
    return Graph(kept, edges)


def aggregate_messages(graph: Graph, send_to: str, message: Column, merge, name: str,
                       src_columns: tuple[str, ...] = (), dst_columns: tuple[str, ...] = ()) -> DataFrame:
    """Send one message per edge to its ``src`` or ``dst`` and merge the messages per vertex.

    ``message`` may read edge columns and the endpoint attributes listed in
    ``src_columns`` / ``dst_columns`` as ``src_<attr>`` / ``dst_<attr>``; only
    the endpoint joins a message needs are made. ``merge`` is an aggregate
    function such as ``F.max`` or ``F.sum``; it combines map-side, so a hub
    receiving a large share of all messages is cheap. Vertices receiving
    nothing are absent.
    """
    if send_to not in ("src", "dst"):
        raise ValueError("send_to must be 'src' or 'dst'")
    edges = graph.edges
    for side, cols in (("src", src_columns), ("dst", dst_columns)):
        if cols:
            edges = _with_endpoint(graph, edges, side, cols)
    msgs = edges.select(F.col(send_to).alias("id"), message.alias("_msg"))
    return msgs.groupBy("id").agg(merge("_msg").alias(name))
