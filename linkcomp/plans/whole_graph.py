"""Jobs over all links as one undirected graph (graph names ignored).

Counts, previews, the component mapping and its export, and the
label-propagation building blocks, each as a DataFrame job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkcomp.operators.components import (
    DEFAULT_MAX_ITERS,
    component_count,
    connected_components,
    endpoint_nodes,
    oriented_pairs,
)
from linkcomp.operators.edges import labels_from_pairs, propagation_rounds
from linkcomp.sources.edge_text import read_edge_list


def edge_count(edges: DataFrame) -> DataFrame:
    """``n_edges``: rows as loaded, repeats, self-loops and NULLs included."""
    return edges.agg(F.count(F.lit(1)).alias("n_edges"))


def node_count(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``n_nodes``: distinct non-null ids over both endpoint columns."""
    return endpoint_nodes(edges, (), src, dst).agg(F.count(F.lit(1)).alias("n_nodes"))


def preview_edges(edges: DataFrame, n: int = 10, src: str = "src", dst: str = "dst") -> DataFrame:
    """The first ``n`` rows by ``src, dst`` (NULL first), repeats kept.
    A sort with a limit runs as a per-task top-k, not a full sort."""
    return (
        edges.select(F.col(src).cast("bigint").alias("src"), F.col(dst).cast("bigint").alias("dst"))
        .orderBy(F.col("src").asc_nulls_first(), F.col("dst").asc_nulls_first())
        .limit(n)
    )


def preview_components(mapping: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` lowest-numbered nodes of a mapping, ascending."""
    return mapping.select("node", "component").orderBy("node").limit(n)


def linked_components(edges: DataFrame, max_iters: int = DEFAULT_MAX_ITERS,
                      work_dir: str | None = None) -> DataFrame:
    """Component labels of nodes that share a row with another node."""
    return connected_components(edges, max_iters=max_iters, keep_isolated=False, work_dir=work_dir)


def reference_round_labels(edges: DataFrame, rounds: int = 2) -> DataFrame:
    """Labels after exactly ``rounds`` rounds of the plain min-label
    propagation rule (or fewer if a round adds nothing new); ids that dropped
    out of the pairs, such as self-loop-only ids, get no row."""
    return labels_from_pairs(propagation_rounds(edges, rounds))


def components_report(edges: DataFrame, max_iters: int = DEFAULT_MAX_ITERS,
                      work_dir: str | None = None) -> DataFrame:
    """``n_edges, n_nodes, n_components`` of one edge table, in one row."""
    mapping = connected_components(edges, max_iters=max_iters, work_dir=work_dir)
    counts = mapping.agg(
        F.count(F.lit(1)).alias("n_nodes"),
        F.count(F.when(F.col("node") == F.col("component"), 1)).alias("n_components"),
    )
    return edge_count(edges).crossJoin(counts).select("n_edges", "n_nodes", "n_components")


def edge_list_report(spark: SparkSession, path: str | list[str], max_iters: int = DEFAULT_MAX_ITERS) -> DataFrame:
    """``n_edges, n_nodes, n_components`` of the graph in edge-list files, plain or gzip.
    A line that is no pair of ids counts as an edge and joins nothing."""
    return components_report(read_edge_list(spark, path), max_iters)


def write_components_csv(mapping: DataFrame, path: str, mode: str = "error",
                         sort: bool = True, keys: tuple[str, ...] = ()) -> None:
    """Write a node → component mapping as UTF-8 CSV with a header.

    With ``sort`` the rows are globally ordered by ``keys..., node``: Spark
    range-partitions them, so the part files, read in name order, are sorted.
    Nothing passes through the driver.
    """
    cols = [*keys, "node", "component"]
    out = mapping.select(*cols)
    if sort:
        out = out.orderBy(*cols[:-1])
    out.write.mode(mode).option("header", True).option("encoding", "UTF-8").csv(path)


__all__ = [
    "component_count",
    "edge_table_summary",
    "components_report",
    "edge_count",
    "linked_components",
    "node_count",
    "preview_components",
    "preview_edges",
    "reference_round_labels",
    "write_components_csv",
]


def edge_table_summary(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """One row describing a dirty edge table: ``n_rows, n_null_src,
    n_self_loops`` (distinct looped ids), ``n_undirected`` (distinct unordered
    pairs of two different ids) and ``n_nodes`` (distinct non-null ids).
    Each part is a one-row aggregate; the cross joins only glue four rows."""
    rows = edges.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col(src).isNull(), 1)).alias("n_null_src"),
    )
    loops = (
        edges.where(F.col(src) == F.col(dst)).select(F.col(src).alias("node")).distinct()
        .agg(F.count(F.lit(1)).alias("n_self_loops"))
    )
    pairs = oriented_pairs(edges, (), src, dst).agg(F.count(F.lit(1)).alias("n_undirected"))
    return (
        rows.crossJoin(loops).crossJoin(pairs).crossJoin(node_count(edges, src, dst))
        .select("n_rows", "n_null_src", "n_self_loops", "n_undirected", "n_nodes")
    )
