"""Jobs over uploaded edge-list files stored as line tables.

``edge_lines`` holds the raw lines (``file, line_no, value``); a line
delivered twice (same file and line number) counts once. ``graph_files`` is the
upload catalogue (``file, dataset, compression, uploaded_at, note``). Each
file is its own graph unless a job says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkcomp.operators.components import DEFAULT_MAX_ITERS, connected_components
from linkcomp.plans.whole_graph import write_components_csv
from linkcomp.sources.edge_text import classify_lines, distinct_lines, parse_edge_lines


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Kept lines, once each: ``file, line_no, value, src, dst, malformed, reason``."""
    return (
        classify_lines(distinct_lines(lines))
        .where(~F.col("skipped"))
        .select("file", "line_no", "value", "src", "dst", "malformed", "reason")
    )


def file_ids(lines: DataFrame) -> DataFrame:
    """``file, id``: every valid id on a kept line (repeats kept)."""
    return (
        parsed_lines(lines)
        .select("file", F.explode(F.array("src", "dst")).alias("id"))
        .where(F.col("id").isNotNull())
    )


def file_components(lines: DataFrame, max_iters: int = DEFAULT_MAX_ITERS,
                    work_dir: str | None = None) -> DataFrame:
    """``file, node, component``: each file's own graph, labelled with the
    smallest id connected to each node within that file."""
    edges = parsed_lines(lines).select("file", "src", "dst")
    return connected_components(edges, keys=["file"], max_iters=max_iters, work_dir=work_dir)


def export_file_components(lines: DataFrame, path: str, mode: str = "error",
                           work_dir: str | None = None) -> DataFrame:
    """Compute :func:`file_components`, write it as CSV sorted by file and
    node, and return the mapping."""
    mapping = file_components(lines, work_dir=work_dir)
    write_components_csv(mapping, path, mode=mode, keys=("file",))
    return mapping


def malformed_line_quarantine(lines: DataFrame) -> DataFrame:
    """``file, line_no, value, reason`` of kept lines that are not a pair of
    valid ids; ``reason`` is ``one_token``, ``bad_first`` or ``bad_second``."""
    return parsed_lines(lines).where(F.col("malformed")).select("file", "line_no", "value", "reason")


def split_quarantine(lines: DataFrame, edges_path: str, quarantine_path: str,
                     mode: str = "error") -> None:
    """Write well-formed kept lines to an edge table and malformed ones, with
    their reason, to a quarantine table."""
    parsed = parsed_lines(lines)
    parsed.where(~F.col("malformed")).select("file", "line_no", "src", "dst").write.mode(mode).parquet(edges_path)
    parsed.where(F.col("malformed")).select("file", "line_no", "value", "reason").write.mode(mode).parquet(
        quarantine_path)


def edge_file_report(lines: DataFrame, mapping: DataFrame | None = None) -> DataFrame:
    """``file, n_edges, n_nodes, n_components`` per distinct file (zeros for
    files whose lines are all skipped)."""
    mapping = mapping if mapping is not None else file_components(lines)
    files = lines.select("file").distinct()
    kept = parsed_lines(lines).groupBy("file").agg(F.count(F.lit(1)).alias("n_edges"))
    counts = mapping.groupBy("file").agg(
        F.count(F.lit(1)).alias("n_nodes"),
        F.count(F.when(F.col("node") == F.col("component"), 1)).alias("n_components"),
    )
    return (
        files.join(kept, "file", "left").join(counts, "file", "left")
        .select("file", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                          for c in ("n_edges", "n_nodes", "n_components")])
    )


def edge_file_largest_component(lines: DataFrame, mapping: DataFrame | None = None) -> DataFrame:
    """``file, component, n_nodes, share``: each file's largest component
    (ties to the smaller id) and its share of the file's nodes."""
    mapping = mapping if mapping is not None else file_components(lines)
    sizes = mapping.groupBy("file", "component").agg(F.count(F.lit(1)).alias("n_nodes"))
    w = Window.partitionBy("file").orderBy(F.col("n_nodes").desc(), F.col("component").asc())
    totals = sizes.groupBy("file").agg(F.sum("n_nodes").alias("total"))
    return (
        sizes.withColumn("rank", F.row_number().over(w)).where(F.col("rank") == 1)
        .join(totals, "file")
        .select("file", "component", "n_nodes", (F.col("n_nodes") / F.col("total")).alias("share"))
    )


def graph_report(lines: DataFrame, max_iters: int = DEFAULT_MAX_ITERS,
                 work_dir: str | None = None) -> DataFrame:
    """``n_edges, n_nodes, n_components`` of all files read as one graph
    (equal ids in different files are one node); kept lines count as edges,
    malformed ones included."""
    edges = parsed_lines(lines).select("src", "dst")
    mapping = connected_components(edges, max_iters=max_iters, work_dir=work_dir)
    counts = mapping.agg(
        F.count(F.lit(1)).alias("n_nodes"),
        F.count(F.when(F.col("node") == F.col("component"), 1)).alias("n_components"),
    )
    return edges.agg(F.count(F.lit(1)).alias("n_edges")).crossJoin(counts)


def edge_file_duplicate_edges(lines: DataFrame) -> DataFrame:
    """``file, n_edge_lines, n_distinct, n_repeated``: edge lines that repeat
    an edge (in either order) listed earlier in the same file."""
    edges = parsed_lines(lines).where(~F.col("malformed"))
    per_pair = (
        edges.select("file", F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b"))
        .groupBy("file", "a", "b").agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_pair.groupBy("file").agg(F.sum("n").alias("n_edge_lines"), F.count(F.lit(1)).alias("n_distinct"))
        .withColumn("n_repeated", F.col("n_edge_lines") - F.col("n_distinct"))
    )


def edge_file_id_ranges(lines: DataFrame) -> DataFrame:
    """``file, min_id, max_id, n_ids, n_negative, n_wide``: id range per file
    and how many distinct ids are negative or need more than 32 bits."""
    ids = file_ids(lines).distinct()
    return ids.groupBy("file").agg(
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.count(F.lit(1)).alias("n_ids"),
        F.count(F.when(F.col("id") < 0, 1)).alias("n_negative"),
        F.count(F.when((F.col("id") < -2147483648) | (F.col("id") > 2147483647), 1)).alias("n_wide"),
    )


def dataset_ingest_summary(lines: DataFrame, files: DataFrame) -> DataFrame:
    """``dataset, n_files, n_lines, n_skipped, n_malformed, n_edges`` per
    catalogued dataset, plus a NULL-dataset row for uncatalogued files."""
    once = classify_lines(distinct_lines(lines))
    per_file = once.groupBy("file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("skipped"), 1)).alias("n_skipped"),
        F.count(F.when(F.col("malformed"), 1)).alias("n_malformed"),
        F.count(F.when(~F.col("skipped") & ~F.col("malformed"), 1)).alias("n_edges"),
    )
    catalogue = files.select("file", "dataset")
    joined = per_file.join(catalogue, "file", "full_outer")
    return joined.groupBy("dataset").agg(
        F.countDistinct("file").alias("n_files"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("n_lines", "n_skipped", "n_malformed", "n_edges")],
    )


def edge_lines_catalog_check(lines: DataFrame, files: DataFrame) -> DataFrame:
    """``file, dataset, in_catalog, n_lines, n_redelivered, status`` for every
    file seen in the lines or the catalogue."""
    per_file = (
        lines.groupBy("file", "line_no").agg(F.count(F.lit(1)).alias("copies"))
        .groupBy("file").agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.sum(F.col("copies") - 1).alias("n_redelivered"),
        )
    )
    catalogue = files.select("file", "dataset").withColumn("_cat", F.lit(True))
    j = per_file.join(catalogue, "file", "full_outer")
    in_cat = F.coalesce("_cat", F.lit(False))
    n_lines = F.coalesce("n_lines", F.lit(0)).cast("bigint")
    return j.select(
        "file", "dataset",
        in_cat.alias("in_catalog"),
        n_lines.alias("n_lines"),
        F.coalesce("n_redelivered", F.lit(0)).cast("bigint").alias("n_redelivered"),
        F.when(~in_cat, "uncatalogued").when(n_lines == 0, "empty").otherwise("ok").alias("status"),
    )


def read_stored_edge_list(lines: DataFrame, on_malformed: str = "drop") -> DataFrame:
    """``src, dst`` of all stored files as one multiset of edges."""
    return parse_edge_lines(distinct_lines(lines), "value", on_malformed, keep=[]).select("src", "dst")
