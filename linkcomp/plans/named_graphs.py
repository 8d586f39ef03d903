"""Jobs over the ``links`` table: link messages of several named graphs.

A row belongs to the graph named by its ``graph`` value trimmed of white space
and lower-cased; rows with a NULL graph belong to no graph. Within a graph,
links are undirected: a row with two non-null ids joins them, and every
non-null id is a node, also when its partner is NULL or the row is a self-loop.
Graphs are separate, so the same id in two graphs is two nodes.

All jobs take DataFrames (``links``, ``catalog``) and return DataFrames.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkcomp.functions.ids import normalized_graph
from linkcomp.operators.components import ComponentsRun, connected_components, oriented_pairs
from linkcomp.workspace import fresh_work_dir

DEFAULT_MIN_DEGREE = 100


# -- shared building blocks ----------------------------------------------------

def named_links(links: DataFrame) -> DataFrame:
    """Links with ``graph`` normalized; rows without a graph dropped."""
    return links.withColumn("graph", normalized_graph("graph")).where(F.col("graph").isNotNull())


def appearances(links: DataFrame, *extra: str) -> DataFrame:
    """``graph, node, other, extra...``: one row per node occurrence in a
    named-graph row (a self-loop row counts once); ``other`` is the row's
    other id, NULL if absent."""
    g = named_links(links)
    extra = list(extra)
    return g.select(
        "graph", *extra,
        F.inline(F.array(
            F.struct(F.col("src").alias("node"), F.col("dst").alias("other")),
            F.struct(
                F.when(F.col("src").isNull() | (F.col("dst") != F.col("src")), F.col("dst")).alias("node"),
                F.col("src").alias("other"),
            ),
        )),
    ).where(F.col("node").isNotNull())


def graph_nodes(links: DataFrame) -> DataFrame:
    """``graph, node``: distinct nodes of each named graph."""
    return appearances(links).select("graph", "node").distinct()


def link_components(links: DataFrame, work_dir: str | None = None,
                    max_iters: int = 50, only: DataFrame | None = None) -> DataFrame:
    """``graph, node, component``: each node of each named graph, or of ``only``, labelled with
    the smallest id joined to it by that graph's links."""
    return connected_components(named_links(links), keys=["graph"], max_iters=max_iters,
                                work_dir=work_dir, only=only)


def stored_components(links: DataFrame, work_dir: str | None = None) -> DataFrame:
    """:func:`link_components` as a stored table, for plans that join it to links.

    Its parts are then put together once, and adaptive execution can split the rows
    of a much-linked node in those joins."""
    path = fresh_work_dir(links.sparkSession, "link-components")
    link_components(links, work_dir).write.parquet(path)
    return links.sparkSession.read.parquet(path)


def node_degree(links: DataFrame) -> DataFrame:
    """``graph, node, degree, n_rows``: distinct other ids linked to the node,
    and the graph's rows the node appears in (repeats counted).

    Two aggregations that both combine map-side: first per (node, other) pair,
    then per node, so a hub's rows never meet in one task unreduced.
    """
    per_pair = (
        appearances(links)
        .groupBy("graph", "node", "other")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_pair.groupBy("graph", "node").agg(
        F.count(F.when(F.col("other").isNotNull() & (F.col("other") != F.col("node")), 1)).alias("degree"),
        F.sum("n").alias("n_rows"),
    )


def stored_degrees(links: DataFrame) -> DataFrame:
    """:func:`node_degree` as a stored table, which can be joined to the links of a hub like
    :func:`stored_components`."""
    path = fresh_work_dir(links.sparkSession, "node-degrees")
    node_degree(links).write.parquet(path)
    return links.sparkSession.read.parquet(path)


def with_labels(links: DataFrame, mapping: DataFrame) -> DataFrame:
    """Named-graph rows with the component of their non-null ids as ``component``."""
    g = named_links(links).withColumn("node", F.coalesce("src", "dst")).where(F.col("node").isNotNull())
    return g.join(mapping, ["graph", "node"])


# -- component reports ----------------------------------------------------------

def component_sizes(links: DataFrame, mapping: DataFrame | None = None) -> DataFrame:
    """``graph, component, n_nodes, n_edges, n_self_loops`` per component."""
    mapping = mapping if mapping is not None else stored_components(links)
    g = named_links(links)
    nodes = mapping.groupBy("graph", "component").agg(F.count(F.lit(1)).alias("n_nodes"))
    edges = (
        oriented_pairs(g, ["graph"])
        .join(mapping.withColumnRenamed("node", "src"), ["graph", "src"])
        .groupBy("graph", "component").agg(F.count(F.lit(1)).alias("n_edges"))
    )
    loops = (
        g.where(F.col("src") == F.col("dst")).select("graph", F.col("src").alias("node")).distinct()
        .join(mapping, ["graph", "node"])
        .groupBy("graph", "component").agg(F.count(F.lit(1)).alias("n_self_loops"))
    )
    return (
        nodes.join(edges, ["graph", "component"], "left")
        .join(loops, ["graph", "component"], "left")
        .select(
            "graph", "component", "n_nodes",
            F.coalesce("n_edges", F.lit(0)).alias("n_edges"),
            F.coalesce("n_self_loops", F.lit(0)).alias("n_self_loops"),
        )
    )


def component_size_histogram(links: DataFrame, mapping: DataFrame | None = None) -> DataFrame:
    """``graph, size, n_components``: how many components have each node count."""
    mapping = mapping if mapping is not None else link_components(links)
    sizes = mapping.groupBy("graph", "component").agg(F.count(F.lit(1)).alias("size"))
    return sizes.groupBy("graph", "size").agg(F.count(F.lit(1)).alias("n_components"))


def largest_components(links: DataFrame, n: int = 10, mapping: DataFrame | None = None) -> DataFrame:
    """``graph, rank, component, n_nodes, n_edges``: the ``n`` largest
    components per graph, ties to the smaller id.

    The rank filter lets Spark keep only the top ``n`` per graph in each task
    before the shuffle, so the window never sees a whole graph.
    """
    sizes = component_sizes(links, mapping)
    w = Window.partitionBy("graph").orderBy(F.col("n_nodes").desc(), F.col("component").asc())
    return (
        sizes.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("graph", F.col("rank").cast("int"), "component", "n_nodes", "n_edges")
    )


def component_members(links: DataFrame, mapping: DataFrame | None = None) -> DataFrame:
    """``graph, component, n_nodes, members``: every component with all of
    its nodes, ascending (the component id first)."""
    mapping = mapping if mapping is not None else link_components(links)
    return mapping.groupBy("graph", "component").agg(
        F.count(F.lit(1)).alias("n_nodes"),
        F.sort_array(F.collect_list("node")).alias("members"),
    )


def component_time_span(links: DataFrame, mapping: DataFrame | None = None) -> DataFrame:
    """``graph, component, first_added_at, last_added_at, n_rows`` per component."""
    mapping = mapping if mapping is not None else stored_components(links)
    return (
        with_labels(links, mapping)
        .groupBy("graph", "component")
        .agg(
            F.min("added_at").alias("first_added_at"),
            F.max("added_at").alias("last_added_at"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )


def singleton_nodes(links: DataFrame) -> DataFrame:
    """``graph, node, reason``: nodes linked to no other node, because their
    only rows are self-loops (``self_loop``) or have a NULL partner (``null_partner``)."""
    a = appearances(links)
    return (
        a.groupBy("graph", "node").agg(
            F.count(F.when(F.col("other").isNotNull() & (F.col("other") != F.col("node")), 1)).alias("linked"),
            F.count(F.when(F.col("other") == F.col("node"), 1)).alias("loops"),
        )
        .where(F.col("linked") == 0)
        .select("graph", "node", F.when(F.col("loops") > 0, "self_loop").otherwise("null_partner").alias("reason"))
    )


def self_loop_nodes(links: DataFrame) -> DataFrame:
    """``graph, node, n_loop_rows, only_self_loop`` for nodes with a self-loop."""
    a = appearances(links)
    return (
        a.groupBy("graph", "node").agg(
            F.count(F.when(F.col("other") == F.col("node"), 1)).alias("n_loop_rows"),
            F.count(F.when(F.col("other").isNotNull() & (F.col("other") != F.col("node")), 1)).alias("linked"),
        )
        .where(F.col("n_loop_rows") > 0)
        .select("graph", "node", "n_loop_rows", (F.col("linked") == 0).alias("only_self_loop"))
    )


def degree_distribution(links: DataFrame) -> DataFrame:
    """``graph, degree, n_nodes``: how many nodes have each degree."""
    return node_degree(links).groupBy("graph", "degree").agg(F.count(F.lit(1)).alias("n_nodes"))


def top_hubs(links: DataFrame, n: int = 20) -> DataFrame:
    """``graph, rank, node, degree, component``: the ``n`` nodes with most
    distinct neighbours per graph, ties to the smaller id."""
    w = Window.partitionBy("graph").orderBy(F.col("degree").desc(), F.col("node").asc())
    top = node_degree(links).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    # Stored, so that these few nodes are known before labels are joined to all.
    path = fresh_work_dir(links.sparkSession, "top-hubs")
    top.write.parquet(path)
    top = links.sparkSession.read.parquet(path)
    return top.join(link_components(links, only=top), ["graph", "node"]).select(
        "graph", F.col("rank").cast("int"), "node", "degree", "component")


def cross_graph_nodes(links: DataFrame) -> DataFrame:
    """``node, graphs, n_rows``: ids found in two or more named graphs."""
    per_graph = appearances(links).groupBy("node", "graph").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_graph.groupBy("node").agg(
            F.sort_array(F.collect_list("graph")).alias("graphs"),
            F.sum("n").alias("n_rows"),
        )
        .where(F.size("graphs") >= 2)
    )


def node_first_seen(links: DataFrame) -> DataFrame:
    """``graph, node, first_added_at, first_received_at``."""
    return appearances(links, "added_at", "received_at").groupBy("graph", "node").agg(
        F.min("added_at").alias("first_added_at"),
        F.min("received_at").alias("first_received_at"),
    )


def graph_label_audit(links: DataFrame, catalog: DataFrame) -> DataFrame:
    """``raw_graph, normalized, n_rows, in_catalog, changed`` per raw graph value."""
    raw = links.groupBy(F.col("graph").alias("raw_graph")).agg(F.count(F.lit(1)).alias("n_rows"))
    names = catalog.select(F.col("graph").alias("normalized")).distinct().withColumn("_cat", F.lit(True))
    return (
        raw.withColumn("normalized", normalized_graph("raw_graph"))
        .join(names, "normalized", "left")
        .select(
            "raw_graph", "normalized", "n_rows",
            F.coalesce("_cat", F.lit(False)).alias("in_catalog"),
            (F.col("normalized") != F.col("raw_graph")).alias("changed"),
        )
    )


def link_graph_report(links: DataFrame, catalog: DataFrame,
                      mapping: DataFrame | None = None) -> DataFrame:
    """``graph, title, n_edges, n_nodes, n_components`` per catalogued or
    linked graph; graphs without links have zeros."""
    mapping = mapping if mapping is not None else link_components(links)
    rows = named_links(links).groupBy("graph").agg(F.count(F.lit(1)).alias("n_edges"))
    counts = mapping.groupBy("graph").agg(
        F.count(F.lit(1)).alias("n_nodes"),
        F.count(F.when(F.col("node") == F.col("component"), 1)).alias("n_components"),
    )
    titles = catalog.select("graph", "title")
    return (
        titles.join(rows, "graph", "full_outer")
        .join(counts, "graph", "left")
        .select(
            "graph", "title",
            F.coalesce("n_edges", F.lit(0)).alias("n_edges"),
            F.coalesce("n_nodes", F.lit(0)).alias("n_nodes"),
            F.coalesce("n_components", F.lit(0)).alias("n_components"),
        )
    )


# -- hubs ------------------------------------------------------------------------

def links_without_hubs(links: DataFrame, degrees: DataFrame, min_degree: int) -> DataFrame:
    """``graph, src, dst`` of the rows that touch no hub. ``degrees`` is a stored table, so that the rows of a
    hub, all with one key, can be split over tasks."""
    hubs = degrees.where(F.col("degree") >= min_degree).select("graph", "node")
    return (
        named_links(links).select("graph", "src", "dst")
        .join(hubs.withColumnRenamed("node", "src"), ["graph", "src"], "left_anti")
        .join(hubs.withColumnRenamed("node", "dst"), ["graph", "dst"], "left_anti")
    )


def components_without_hubs(links: DataFrame, min_degree: int = DEFAULT_MIN_DEGREE,
                            degrees: DataFrame | None = None) -> DataFrame:
    """``graph, node, component`` for every non-hub node after removing hubs
    (degree >= ``min_degree``) and every row touching one."""
    degrees = degrees if degrees is not None else stored_degrees(links)
    keep_nodes = degrees.where(F.col("degree") < min_degree).select("graph", "node")
    rows = links_without_hubs(links, degrees, min_degree)
    # Every non-hub node keeps a row, even if all its links went to hubs.
    lone = keep_nodes.select("graph", F.col("node").alias("src"), F.lit(None).cast("bigint").alias("dst"))
    return connected_components(rows.unionByName(lone), keys=["graph"])


def component_hub_dependence(links: DataFrame, min_degree: int = DEFAULT_MIN_DEGREE) -> DataFrame:
    """``graph, component, n_nodes, n_hubs, n_pieces, largest_piece``: how each
    component falls apart when its hubs are removed."""
    degrees = stored_degrees(links)
    full = link_components(links)
    pieces = components_without_hubs(links, min_degree, degrees).withColumnRenamed("component", "piece")
    hub_flag = degrees.select("graph", "node", (F.col("degree") >= min_degree).alias("is_hub"))
    nodes = full.join(hub_flag, ["graph", "node"]).join(pieces, ["graph", "node"], "left")
    piece_sizes = (
        nodes.where(F.col("piece").isNotNull())
        .groupBy("graph", "component", "piece").agg(F.count(F.lit(1)).alias("size"))
        .groupBy("graph", "component").agg(
            F.count(F.lit(1)).alias("n_pieces"), F.max("size").alias("largest_piece"))
    )
    totals = nodes.groupBy("graph", "component").agg(
        F.count(F.lit(1)).alias("n_nodes"),
        F.count(F.when(F.col("is_hub"), 1)).alias("n_hubs"),
    )
    return totals.join(piece_sizes, ["graph", "component"], "left").select(
        "graph", "component", "n_nodes", "n_hubs",
        F.coalesce("n_pieces", F.lit(0)).alias("n_pieces"),
        F.coalesce("largest_piece", F.lit(0)).alias("largest_piece"),
    )


# -- delivery quality ------------------------------------------------------------

def delivery_duplicate_report(links: DataFrame) -> DataFrame:
    """``graph, n_rows, n_exact_repeats, n_both_directions, n_self_loop_rows``
    per normalized graph (NULL graph as its own row)."""
    g = links.withColumn("graph_name", normalized_graph("graph"))
    copies = (
        g.groupBy("graph_name", "src", "dst", "graph", "added_at", "received_at")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("graph_name").agg(
            F.sum("n").alias("n_rows"),
            F.sum(F.col("n") - 1).alias("n_exact_repeats"),
            F.coalesce(F.sum(F.when(F.col("src") == F.col("dst"), F.col("n"))), F.lit(0)).alias("n_self_loop_rows"),
        )
    )
    both = (
        g.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
        .select("graph_name", F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo"),
                (F.col("src") > F.col("dst")).alias("forward"))
        .distinct()
        .groupBy("graph_name", "hi", "lo").agg(F.count(F.lit(1)).alias("dirs"))
        .where(F.col("dirs") == 2)
        .groupBy(F.col("graph_name").alias("both_graph")).agg(F.count(F.lit(1)).alias("n_both_directions"))
    )
    # The NULL graph is a group of its own, so the join matches NULL to NULL.
    return (
        copies.join(both, copies.graph_name.eqNullSafe(both.both_graph), "left")
        .select(
            F.col("graph_name").alias("graph"), "n_rows", "n_exact_repeats",
            F.coalesce("n_both_directions", F.lit(0)).alias("n_both_directions"),
            "n_self_loop_rows",
        )
    )


def late_link_report(links: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """``graph, n_rows, n_late, max_delay_seconds, late_share`` per normalized
    graph: how many rows arrived more than ``late_after_seconds`` after they were made."""
    delay = (F.unix_micros("received_at") - F.unix_micros("added_at")) / F.lit(1_000_000.0)
    return (
        links.select(normalized_graph("graph").alias("graph"), delay.alias("delay"))
        .groupBy("graph").agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(F.col("delay") > late_after_seconds, 1)).alias("n_late"),
            F.max("delay").alias("max_delay_seconds"),
        )
        .withColumn("late_share", F.col("n_late") / F.col("n_rows"))
    )


# -- approximate views -------------------------------------------------------------

def approx_node_count(links: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``graph, n_nodes_approx``: HyperLogLog++ estimate of distinct nodes
    (relative standard deviation ``rsd``)."""
    return appearances(links).groupBy("graph").agg(
        F.approx_count_distinct("node", rsd).cast("double").alias("n_nodes_approx"))


def approx_degree_quantiles(links: DataFrame, accuracy: int = 1000) -> DataFrame:
    """``graph, p50, p90, p99, max_degree``: approximate degree percentiles
    (rank error about 1/``accuracy`` of the node count); the maximum is exact."""
    q = F.percentile_approx("degree", [0.5, 0.9, 0.99], accuracy)
    return node_degree(links).groupBy("graph").agg(q.alias("q"), F.max("degree").alias("max_degree")).select(
        "graph",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
        F.col("max_degree").cast("bigint"),
    )


def approx_component_count(links: DataFrame, rounds: int = 5,
                           work_dir: str | None = None) -> DataFrame:
    """``graph, n_components_estimate, at_least, at_most``: the number of
    components, bounded after at most ``rounds`` contraction rounds.

    A round keeps components and nodes and leaves ever fewer pairs. Each pair
    joins at most two components, so there are at least nodes less pairs; each
    component has a node without a smaller neighbour, so there are at most as many
    as such nodes. The estimate is the middle of the two, and exact once they meet.
    """
    run = ComponentsRun(named_links(links), ["graph"], work_dir=work_dir).run(rounds)
    # A node's pairs are summed first, so a large graph is no hot key.
    nodes = run.pairs_by_node().groupBy("graph").agg(
        F.count(F.lit(1)).alias("n_nodes"), F.sum("n_pairs").alias("n_pairs"),
        F.count(F.when(F.col("n_pairs") == 0, 1)).alias("at_most"))
    return nodes.withColumn("at_least", F.greatest(F.lit(1), F.col("n_nodes") - F.col("n_pairs"))).select(
        "graph", F.round((F.col("at_least") + F.col("at_most")) / 2).cast("bigint").alias("n_components_estimate"),
        F.col("at_least").cast("bigint"), F.col("at_most").cast("bigint"))


# -- time ---------------------------------------------------------------------------

def month_starts(first: dt.date, last: dt.date) -> list[dt.datetime]:
    """First instants (UTC) of each month from ``first`` through ``last``."""
    out, y, m = [], first.year, first.month
    while (y, m) <= (last.year, last.month):
        out.append(dt.datetime(y, m, 1, tzinfo=dt.timezone.utc))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def links_as_of(links: DataFrame, cutoff: dt.datetime, column: str = "added_at") -> DataFrame:
    """Links whose ``column`` is before ``cutoff``."""
    return links.where(F.col(column) < F.lit(cutoff))
