"""Iterative graph algorithms on DataFrames: components, strong components, triangles, PageRank.

Every iteration is a handful of joins and partial aggregations. The state
of each round is written as a reliable checkpoint to the shared checkpoint
folder (computed once, cached while it is written), which cuts the lineage
so plans stay small, and a lost executor never forces earlier rounds to be
recomputed. One small count per round tests convergence. Reaching a safety
cap raises an error; partial labels are never returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.operators.relational import split_hot_join
from keelson.session import at_once, reliable_checkpoint, stored_table

# A vertex with more out-edges than this sends its rank from several partitions.
PART_EDGES = 100_000
# So few arcs are quicker to search in one place than in further rounds of jobs.
FEW_ARCS = 100_000


class ConvergenceError(RuntimeError):
    """An iterative algorithm reached its round cap before its fixed point."""


def _hashed(df: DataFrame, *columns: str) -> DataFrame:
    """Hash-partition ``df`` by ``columns`` into the session's shuffle partition count.

    A reliable checkpoint keeps this partitioning, so the per-round joins on
    ``columns`` shuffle only the small side (the round's frontier), never the
    edge table again.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *columns)


# ---------------------------------------------------------------------------
# Weakly connected components: alternating large-star / small-star
# (Kiveris, Lattanzi, Mirrokni, Rastogi, Vassilvitskii, "Connected Components
# in MapReduce and Beyond", SoCC 2014). Rounds grow with log^2 of the vertex
# count, not with the length of the longest path. The least neighbours are
# stored before they meet the links, so Spark can split the links of a hub.


def _links(edges: DataFrame) -> DataFrame:
    """Undirected links as distinct (x, y) pairs with x > y; self-loops dropped."""
    return (edges.select(F.greatest("src", "dst").alias("x"), F.least("src", "dst").alias("y"))
            .where(F.col("x") != F.col("y")).distinct())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select(F.col("x").alias("u"), F.col("y").alias("v")).unionByName(
        links.select(F.col("y").alias("u"), F.col("x").alias("v")))
    low = stored_table(both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m")), "least-neighbours")
    larger = both.where(F.col("v") > F.col("u")).join(low, "u")
    return larger.select(F.col("v").alias("x"), F.col("m").alias("y")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    low = stored_table(links.groupBy("x").agg(F.min("y").alias("m")), "least-neighbours")
    joined = links.join(low, "x")
    moved = joined.select(F.col("y").alias("x"), F.col("m").alias("y"))
    centre = low.select("x", F.col("m").alias("y"))
    return moved.unionByName(centre).where(F.col("x") != F.col("y")).distinct()


def _star_violations(links: DataFrame) -> DataFrame:
    """Vertices breaking the star-forest shape: several links, or a link target that links onward."""
    multi = links.groupBy("x").agg(F.count("*").alias("n")).where(F.col("n") > 1).select("x")
    moving_roots = links.select(F.col("y").alias("x")).join(links.select("x"), "x", "left_semi")
    return multi.unionByName(moving_roots)


def weak_components(vertex_ids: DataFrame, edges: DataFrame, max_rounds: int = 500) -> DataFrame:
    """``id, component``: the smallest id of each vertex's component, ignoring direction.

    ``vertex_ids`` must hold every vertex (column ``id``), including edge
    endpoints; a vertex without edges is its own component. The loop stops
    when the links form a forest of stars centred on each component's
    smallest id, the fixed point of both steps.
    """
    return _for_all(vertex_ids, _weak_labels(edges, max_rounds))


def _weak_labels(edges: DataFrame, max_rounds: int = 500) -> DataFrame:
    """``id, component`` of the vertices that an edge joins to a smaller one, directly or through others."""
    links = stored_table(_links(edges), "links")
    for _ in range(max_rounds):
        links = stored_table(_small_star(_large_star(links)), "links")
        if _star_violations(links).isEmpty():
            return links.select(F.col("x").alias("id"), F.col("y").alias("component"))
    raise ConvergenceError(f"weak components did not converge in {max_rounds} rounds")


def _for_all(vertex_ids: DataFrame, labels: DataFrame) -> DataFrame:
    """``id, component`` of every vertex; one without a label is its own component."""
    return (vertex_ids.select("id").join(labels, "id", "left")
            .select("id", F.coalesce("component", "id").alias("component")))


# ---------------------------------------------------------------------------
# Strongly connected components: trimming plus forward-backward colouring
# (Orzan 2004; Slota, Rajamanickam, Madduri, "BFS and Coloring-based
# Parallel Algorithms for Strongly Connected Components", IPDPS 2014), with
# chains taken out first. Every pass removes vertices that lack an in-arc or
# an out-arc, then replaces each chain of vertices with one in-arc and one
# out-arc by a single arc, found by pointer doubling, so long paths and rings
# take a logarithmic number of rounds. What is left is coloured: the minimum
# id spreads forward, and the vertices that reach their colour's root within
# the colour are its component. Every pass removes a vertex or is the last.
# Vertices joined by arcs in both directions share a component, so they are
# merged before anything else: their weak components become single vertices. A few of them can wait until
# nothing else gets on.
# Each pass leaves a fraction of the arcs, and the last few are searched directly.
# Many graphs have one giant component, and peeling it off layer by layer takes long. So the first step
# searches from the busiest vertex in both directions: what it meets both ways shares a component with it.
# That core becomes one vertex, and most arcs are gone. Weak components are the same with the core merged.


def _simple_arcs(edges: DataFrame) -> DataFrame:
    return edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct()


def _without(arcs: DataFrame, gone: DataFrame) -> DataFrame:
    """Arcs that touch no vertex of ``gone`` (column ``id``)."""
    return (arcs.join(gone.select(F.col("id").alias("src")), "src", "left_anti")
            .join(gone.select(F.col("id").alias("dst")), "dst", "left_anti").select("src", "dst"))


def _dead(arcs: DataFrame) -> DataFrame:
    """Vertices that are only a source or only a target: components of their own."""
    ends = arcs.select(F.explode(F.array(F.struct(F.col("src").alias("id"), F.lit(1).alias("out")),
                                         F.struct(F.col("dst").alias("id"), F.lit(0).alias("out")))).alias("e")).select("e.*")
    return ends.groupBy("id").agg(F.min("out").alias("low"), F.max("out").alias("high")).where("low = high").select("id")


def _chains(arcs: DataFrame) -> tuple[DataFrame, DataFrame] | None:
    """(``id, head, tail`` of the inner vertices of chains, ``id, component`` of closed rings).

    An inner vertex has one in-arc and one out-arc. Each round doubles how far
    its pointers look; they stop at the first vertex that is not inner. Two
    stretches of a row that follow each other and have the same smallest id
    overlap: they go round a ring, and have seen all of it. None if there is
    no inner vertex.
    """
    ahead = arcs.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("n"), F.min("dst").alias("tail")).where("n = 1")
    behind = arcs.groupBy(F.col("dst").alias("id")).agg(F.count("*").alias("n"), F.min("src").alias("head")).where("n = 1")
    state = reliable_checkpoint(ahead.drop("n").join(behind.drop("n"), "id").select(
        "id", "head", "tail", F.col("id").alias("low"), F.lit(False).alias("ring"), F.lit(True).alias("open")))
    if state.isEmpty():
        return None
    while not state.where("open").isEmpty():
        forward = state.select(F.col("id").alias("tail"), F.col("tail").alias("tail2"), F.col("low").alias("low2"),
                               F.col("ring").alias("ring2"))
        backward = state.select(F.col("id").alias("head"), F.col("head").alias("head2"))
        ring = F.coalesce(F.col("ring") | F.col("ring2") | (F.col("low") == F.col("low2")), F.lit(False))
        state = reliable_checkpoint(
            state.join(forward, "tail", "left").join(backward, "head", "left").select(
                "id", F.coalesce("head2", "head").alias("head"), F.coalesce("tail2", "tail").alias("tail"),
                F.least("low", "low2").alias("low"), ring.alias("ring"), (F.col("tail2").isNotNull() & ~ring).alias("open")))
    return state.where("not ring").select("id", "head", "tail"), state.where("ring").select("id", F.col("low").alias("component"))


def _forward_colours(arcs: DataFrame) -> DataFrame:
    """``id, colour``: the smallest id from which each vertex of ``arcs`` is reachable."""
    ids = arcs.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    state = reliable_checkpoint(ids.select("id", F.col("id").alias("colour"), F.lit(True).alias("changed")))
    while not state.where("changed").isEmpty():
        offers = (arcs.join(state.where("changed").select(F.col("id").alias("src"), "colour"), "src")
                  .groupBy(F.col("dst").alias("id")).agg(F.min("colour").alias("offer")))
        better = F.coalesce(F.col("offer") < F.col("colour"), F.lit(False))
        state = reliable_checkpoint(state.join(offers, "id", "left").select(
            "id", F.when(better, F.col("offer")).otherwise(F.col("colour")).alias("colour"), better.alias("changed")))
    return state.select("id", "colour")


def _backward_reach(colours: DataFrame, arcs: DataFrame) -> DataFrame:
    """``id, component`` of the vertices that reach their colour's root within the colour."""
    same = reliable_checkpoint(
        arcs.join(colours.select(F.col("id").alias("src"), F.col("colour").alias("c")), "src")
        .join(colours.select(F.col("id").alias("dst"), F.col("colour").alias("c2")), "dst")
        .where(F.col("c") == F.col("c2")).select("src", "dst"))
    root = F.col("id") == F.col("colour")
    state = reliable_checkpoint(colours.select("id", "colour", root.alias("reached"), root.alias("fresh")))
    while not state.where("fresh").isEmpty():
        news = (same.join(state.where("fresh").select(F.col("id").alias("dst")), "dst", "left_semi")
                .select(F.col("src").alias("id"), F.lit(True).alias("hit")).distinct())
        newly = F.col("hit").isNotNull() & ~F.col("reached")
        state = reliable_checkpoint(state.join(news, "id", "left").select(
            "id", "colour", (F.col("reached") | newly).alias("reached"), newly.alias("fresh")))
    return state.where("reached").select("id", F.col("colour").alias("component"))


def _chain_components(chain: DataFrame, labels: DataFrame) -> DataFrame:
    """``id, component`` of inner vertices whose chain begins and ends in one component."""
    known = chain
    for end in ("head", "tail"):
        own = labels.select(F.col("id").alias(end), F.col("component").alias(f"{end}_label"))
        known = known.join(own, end, "left").withColumn(f"{end}_label", F.coalesce(f"{end}_label", end))
    return known.where("head_label = tail_label").select("id", F.col("head_label").alias("component"))


def _mutual_groups(arcs: DataFrame, few: int) -> DataFrame | None:
    """``id, group`` of the vertices that arcs in both directions join to a smaller one; None if ``few`` or none do."""
    reverse = arcs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    mutual = reliable_checkpoint(arcs.where("src > dst").join(reverse, ["src", "dst"], "left_semi"))
    if mutual.count() <= few:
        return None
    ends = mutual.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    return stored_table(weak_components(ends, mutual).where("id <> component")
                        .select("id", F.col("component").alias("group")), "mutual-groups")


def _merged(arcs: DataFrame, groups: DataFrame) -> DataFrame:
    """The arcs between groups; a vertex outside all groups stays itself."""
    for end in ("src", "dst"):
        of_end = groups.select(F.col("id").alias(end), F.col("group").alias(f"{end}_group"))
        arcs = arcs.join(of_end, end, "left")
    return _simple_arcs(arcs.select(F.coalesce("src_group", "src").alias("src"), F.coalesce("dst_group", "dst").alias("dst")))


def _group_components(groups: DataFrame, labels: DataFrame) -> DataFrame:
    """``id, component`` of merged vertices: that of the vertex that stood for them."""
    found = groups.join(labels.select(F.col("id").alias("group"), "component"), "group", "left")
    return found.select("id", F.coalesce("component", "group").alias("component"))


def _met(arcs: DataFrame, hub: int, near: str, far: str, few: int) -> DataFrame:
    """``id`` of ``hub`` and the vertices met from it along arcs ``near`` to ``far``, until a step meets few more."""
    met = fresh = arcs.sparkSession.createDataFrame([(hub,)], "id bigint")
    n_fresh, n_before = 1, 0
    while n_fresh > min(few, n_before):
        ahead = arcs.join(fresh.select(F.col("id").alias(near)), near).select(F.col(far).alias("id")).distinct()
        fresh = stored_table(ahead.join(met, "id", "left_anti"), "met")
        n_fresh, n_before = fresh.count(), n_fresh
        met = met.unionByName(fresh)
    return met


def _core(arcs: DataFrame) -> DataFrame | None:
    """``id, group`` of the vertices found to share a component with the busiest vertex; None if there is none.

    The search stops where its steps dwindle, so a few members may stay out; later passes find them.
    """
    ends = [arcs.groupBy(F.col(end).alias("id")).agg(F.count("*").alias(end)) for end in ("src", "dst")]
    hub = ends[0].join(ends[1], "id").orderBy(F.desc(F.col("src") * F.col("dst")), "id").select("id").first()
    if hub is None:
        return None
    few = arcs.count() // 100
    after, before = at_once(lambda: _met(arcs, hub.id, "src", "dst", few), lambda: _met(arcs, hub.id, "dst", "src", few))
    return _one_group(after.join(before, "id"))


def _one_group(ids: DataFrame) -> DataFrame:
    """``id, group``: the ``group`` is the smallest of all ``ids``, which has no row."""
    ids = stored_table(ids, "group")
    least = ids.agg(F.min("id")).first()[0]
    return ids.where(F.col("id") != least).select("id", F.lit(least).cast("bigint").alias("group"))


def _with_merged_core(edges: DataFrame, few_arcs: int) -> tuple[DataFrame, DataFrame | None]:
    """The arcs with the core as one vertex, and its ``id, group``; None if there is no core or few arcs."""
    arcs = stored_table(edges.select("src", "dst").where("src <> dst"), "arcs")
    core = _core(arcs) if arcs.count() > few_arcs else None
    return stored_table(_simple_arcs(arcs) if core is None else _merged(arcs, core), "arcs"), core


def _with_core(labels: DataFrame, core: DataFrame | None) -> DataFrame:
    """``labels`` and those of the core's members: all have that of the vertex that stood for them."""
    first = None if core is None else core.first()
    if first is None:
        return labels
    named = labels.where(F.col("id") == first.group).first()
    return labels.unionByName(core.select("id", F.lit(first.group if named is None else named.component).alias("component")))


def _weak_labels_around(arcs: DataFrame, core: DataFrame | None) -> DataFrame:
    """What :func:`_weak_labels` finds, with all vertices next to the core merged first, as most arcs touch them."""
    first = None if core is None else core.first()
    if first is None:
        return _weak_labels(arcs)
    near = arcs.where((F.col("src") == first.group) | (F.col("dst") == first.group))
    group = _one_group(near.select(F.explode(F.array("src", "dst")).alias("id")).distinct())
    return _with_core(_weak_labels(_merged(arcs, group)), group)


def _searched_components(arcs: DataFrame) -> DataFrame:
    """``id, component`` of the few arcs left, by a depth-first search (Tarjan 1972) outside Spark."""
    ahead: dict[int, list[int]] = {}
    for src, dst in arcs.collect():
        ahead.setdefault(src, []).append(dst)
        ahead.setdefault(dst, [])
    order, low, open_ids, found = {}, {}, [], []
    for start in ahead:
        path = [] if start in order else [(start, iter(ahead[start]))]
        while path:
            vertex, targets = path[-1]
            if vertex not in order:
                order[vertex] = low[vertex] = len(order)
                open_ids.append(vertex)
            for target in targets:
                if target not in order:
                    path.append((target, iter(ahead[target])))
                    break
                low[vertex] = min(low[vertex], low.get(target, low[vertex]))
            else:
                path.pop()
                if path:
                    low[path[-1][0]] = min(low[path[-1][0]], low[vertex])
                if low[vertex] == order[vertex]:
                    members = [open_ids.pop()]
                    while members[-1] != vertex:
                        members.append(open_ids.pop())
                    least = min(members)
                    for member in members:
                        found.append((member, least))
                        del low[member]  # a closed vertex no longer lowers others
    return arcs.sparkSession.createDataFrame(found, "id bigint, component bigint")


def strong_components(vertex_ids: DataFrame, edges: DataFrame, few_arcs: int = FEW_ARCS) -> DataFrame:
    """``id, component``: the smallest id among the vertices mutually reachable with each vertex.

    Runs to completion whatever the length of paths. Self-loops and repeated
    edges change nothing. ``few_arcs`` bounds what is searched on the driver.
    """
    arcs, core = _with_merged_core(edges, few_arcs)
    return _for_all(vertex_ids, _with_core(_strong_labels(arcs, few_arcs), core))


def weak_and_strong_components(vertex_ids: DataFrame, edges: DataFrame, few_arcs: int = FEW_ARCS) -> tuple[DataFrame, DataFrame]:
    """What :func:`weak_components` and :func:`strong_components` return, with the core searched once for both."""
    arcs, core = _with_merged_core(edges, few_arcs)
    both = at_once(lambda: _weak_labels_around(arcs, core), lambda: _strong_labels(arcs, few_arcs))
    weak, strong = (_for_all(vertex_ids, _with_core(labels, core)) for labels in both)
    return weak, strong


def _strong_labels(arcs: DataFrame, few_arcs: int) -> DataFrame:
    """``id, component`` of the vertices of ``arcs``; those without a row are components of their own."""
    labels = arcs.select(F.col("src").alias("id"), F.col("dst").alias("component")).limit(0)
    replaced, stuck = [], False
    while (left := arcs.count()) > few_arcs:
        few_mutual = 0 if stuck else left // 10
        groups = _mutual_groups(arcs, few_mutual)
        if groups is not None:
            replaced.append((_group_components, groups))
            arcs = reliable_checkpoint(_merged(arcs, groups))
        dead = reliable_checkpoint(_dead(arcs))
        trimmed = not dead.isEmpty()
        if trimmed:
            arcs = reliable_checkpoint(_without(arcs, dead))
        found = _chains(arcs)
        if found is not None:
            chain, rings = found
            replaced.append((_chain_components, chain))
            labels = labels.unionByName(rings)
            short = chain.select(F.col("head").alias("src"), F.col("tail").alias("dst")).where("src != dst")
            inner = chain.select("id").unionByName(rings.select("id"))
            arcs = reliable_checkpoint(_without(arcs, inner).unionByName(short).distinct())
        stuck = found is None and not trimmed
        if stuck and not few_mutual:
            part = reliable_checkpoint(_backward_reach(_forward_colours(arcs), arcs))
            labels = labels.unionByName(part)
            arcs = reliable_checkpoint(_without(arcs, part))
    if left:
        labels = labels.unionByName(_searched_components(arcs))
    labels = reliable_checkpoint(labels)
    for components_of, vertices in reversed(replaced):
        labels = reliable_checkpoint(labels.unionByName(components_of(vertices, labels)))
    least = reliable_checkpoint(labels.groupBy("component").agg(F.least(F.col("component"), F.min("id")).alias("least")))
    named = split_hot_join(labels, least, "component", "component").select("id", F.col("least").alias("component"))
    roots = least.select(F.col("component").alias("id"), F.col("least").alias("component"))
    return stored_table(named.unionByName(roots).distinct(), "strong-labels")


# ---------------------------------------------------------------------------
# Triangles: orient every undirected simple edge from the endpoint of lower
# (degree, id) to the higher one, join oriented 2-paths and close them
# (Suri, Vassilvitskii, "Counting Triangles and the Curse of the Last
# Reducer", WWW 2011). Each vertex keeps at most sqrt(2m) out-edges after
# orientation, so the 2-paths number O(m^1.5) even with hubs, and every
# triangle is found exactly once.


def triangle_counts(vertex_ids: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, triangles`` for every vertex; direction, repeats and self-loops are ignored."""
    links = _links(edges).select(F.col("x").alias("a"), F.col("y").alias("b"))
    deg = stored_table(links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("d")), "degrees")
    ranked = (links.join(deg.select(F.col("id").alias("a"), F.col("d").alias("da")), "a")
              .join(deg.select(F.col("id").alias("b"), F.col("d").alias("db")), "b"))
    a_first = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b")))
    oriented = reliable_checkpoint(ranked.select(
        F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("lo"),
        F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("hi")))
    first = oriented.select(F.col("lo").alias("p"), F.col("hi").alias("q"))
    second = oriented.select(F.col("lo").alias("q"), F.col("hi").alias("r"))
    paths = first.join(second, "q")
    closing = oriented.select(F.col("lo").alias("p"), F.col("hi").alias("r"))
    triangles = paths.join(closing, ["p", "r"], "left_semi")
    credits = (triangles.select(F.explode(F.array("p", "q", "r")).alias("id"))
               .groupBy("id").agg(F.count("*").alias("triangles")))
    return (vertex_ids.select("id").join(credits, "id", "left")
            .select("id", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles")))


# ---------------------------------------------------------------------------
# PageRank by delta propagation to a tolerance: every vertex starts with
# rank = delta = reset probability; a vertex whose delta was set in the
# previous round and exceeds the tolerance sends delta / out-degree along
# each out-edge; a receiver adds (1 - reset) x the sum to its rank and keeps
# that amount as its new delta. Rounds stop when nothing is sent. Ranks are
# not rescaled.


def _rank_shares(edges: DataFrame, part_edges: int) -> tuple[DataFrame, DataFrame]:
    """(``src, part, dst, w``: the share of its rank that a vertex sends along its edges; ``id, parts``).

    The edges of a vertex with many of them are dealt to several parts, each of
    which gets a partition of its own choosing, so no task holds them all.
    """
    out = stored_table(edges.groupBy("src").agg(F.count("*").alias("deg")).select(
        "src", "deg", F.ceil(F.col("deg") / part_edges).cast("int").alias("parts")), "out-degrees")
    shares = (edges.groupBy("src", "dst").agg(F.count("*").alias("n")).join(out, "src").select(
        "src", F.pmod(F.xxhash64("dst"), F.col("parts")).cast("int").alias("part"), "dst", (F.col("n") / F.col("deg")).alias("w")))
    return reliable_checkpoint(_hashed(shares, "src", "part")), out.select(F.col("src").alias("id"), "parts")


def pagerank(vertex_ids: DataFrame, edges: DataFrame, tol: float = 0.1, reset_prob: float = 0.15,
             max_rounds: int = 10_000, part_edges: int = PART_EDGES) -> DataFrame:
    """``id, rank`` of every vertex; edge attributes are ignored, repeated edges count each time."""
    shares, parts = _rank_shares(edges, part_edges)
    state = reliable_checkpoint(vertex_ids.select("id").join(parts, "id", "left").select(
        "id", "parts", F.lit(reset_prob).alias("rank"), F.lit(reset_prob).alias("delta"), F.lit(True).alias("fresh")))
    damping = 1.0 - reset_prob
    for _ in range(max_rounds):
        senders = state.where(F.col("fresh") & (F.col("delta") > F.lit(tol)) & F.col("parts").isNotNull()).select(
            F.col("id").alias("src"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "delta")
        received = (shares.join(senders, ["src", "part"])
                    .groupBy(F.col("dst").alias("id"))
                    .agg((F.lit(damping) * F.sum(F.col("delta") * F.col("w"))).alias("incoming")))
        state = reliable_checkpoint(
            state.join(received, "id", "left").select(
                "id", "parts",
                (F.col("rank") + F.coalesce("incoming", F.lit(0.0))).alias("rank"),
                F.coalesce("incoming", "delta").alias("delta"),
                F.col("incoming").isNotNull().alias("fresh")))
        if state.where("fresh").isEmpty():
            return state.select("id", "rank")
    raise ConvergenceError(f"pagerank did not converge in {max_rounds} rounds")


# ---------------------------------------------------------------------------
# Steps to chosen vertices: a breadth-first search against the direction of
# the edges, from all targets at once. Each round joins the edges with the
# vertices found in the round before.


def steps_to(targets: DataFrame, edges: DataFrame, max_rounds: int = 10_000) -> DataFrame:
    """``id, target, steps``: the fewest edges that lead from each vertex to each target (column ``target``) it reaches.

    A target is 0 steps from itself. Self-loops and repeated edges change nothing.
    """
    arcs = stored_table(_simple_arcs(edges), "arcs")
    found = fresh = reliable_checkpoint(targets.select(
        F.col("target").alias("id"), "target", F.lit(0).alias("steps")).distinct())
    for step in range(1, max_rounds + 1):
        reached = arcs.join(fresh.select(F.col("id").alias("dst"), "target"), "dst").select(F.col("src").alias("id"), "target").distinct()
        fresh = reliable_checkpoint(reached.join(found, ["id", "target"], "left_anti").withColumn("steps", F.lit(step)))
        if fresh.isEmpty():
            return found
        found = found.unionByName(fresh)
        if step % 8 == 0:  # keep the plan of a long search short
            found = reliable_checkpoint(found)
    raise ConvergenceError(f"steps to the targets were not complete after {max_rounds} rounds")
