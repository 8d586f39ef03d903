"""Text exports of the named graphs, for tools that work on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkcomp.operators.components import endpoint_nodes, oriented_pairs
from linkcomp.operators.distances import stored
from linkcomp.operators.running_totals import total_before
from linkcomp.plans.named_graphs import named_links, stored_components

#: The largest node number that fits in 32 bits.
MAX_NUMBER = (1 << 31) - 1


class TooManyNodes(ValueError):
    """Raised when a graph has more nodes than the numbers allow."""


def compact_id_edge_list(links: DataFrame, out_dir: str, max_number: int = MAX_NUMBER) -> DataFrame:
    """``graph, src, dst``: each graph's links with its nodes numbered from 0, by ascending id.

    ``out_dir`` gets the folder ``edges`` with a text file or more for each graph, one
    ``u v`` line for each link, and the table ``ids`` (``graph, number, node``) to turn numbers back.
    A link is listed once, its larger number first. A graph with a number above
    ``max_number`` is an error, and nothing is written."""
    rows = named_links(links)
    nodes = endpoint_nodes(rows, ["graph"]).withColumn("one", F.lit(1).cast("bigint"))
    numbered = total_before(nodes, ["graph"], "node", "one", "number").select("graph", "number", "node")
    largest = numbered.agg(F.max("number")).first()[0] or 0
    if largest > max_number:
        raise TooManyNodes(f"a graph needs node numbers up to {largest}, which is over {max_number}")
    ids = stored(numbered.withColumn("number", F.col("number").cast("int")), f"{out_dir}/ids")
    edges = rows.where("src is not null and dst is not null").select(
        "graph", F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()
    for end in ("src", "dst"):
        number = ids.select("graph", F.col("node").alias(end), "number")
        edges = edges.join(number, ["graph", end]).withColumn(end, F.col("number")).drop("number")
    edges = stored(edges.select("graph", "src", "dst"), f"{out_dir}/table")
    edges.select("graph", F.concat_ws(" ", "src", "dst").alias("value")).write.partitionBy("graph").text(f"{out_dir}/edges")
    return edges


def component_split_export(links: DataFrame, out_dir: str, n_files: int = 16) -> DataFrame:
    """``graph, component, n_nodes, n_lines, file_no``: every component and the file that holds it.

    ``out_dir`` gets ``n_files`` gzip files of ``u v`` lines for each graph, as
    ``graph=.../file_no=.../*.txt.gz``. A node without links has the line ``x x``. Components stand one after
    another, and the file in which a component's first line falls takes all of it. So a file is
    longer than an even share by less than its last component."""
    mapping = stored_components(links)
    pairs = oriented_pairs(named_links(links), ["graph"]).join(mapping.withColumnRenamed("node", "src"), ["graph", "src"])
    alone = mapping.groupBy("graph", "component").agg(F.count(F.lit(1)).alias("n")).where("n = 1")
    lines = stored(
        pairs.select("graph", "component", "src", "dst").unionByName(
            alone.select("graph", "component", F.col("component").alias("src"), F.col("component").alias("dst"))),
        f"{out_dir}/lines")
    counts = lines.groupBy("graph", "component").agg(F.count(F.lit(1)).alias("n_lines")).join(
        mapping.groupBy("graph", "component").agg(F.count(F.lit(1)).alias("n_nodes")), ["graph", "component"])
    totals = lines.groupBy("graph").agg(F.count(F.lit(1)).alias("total"))
    share = F.floor(F.col("before") * n_files / F.col("total")).cast("int")
    files = stored(
        total_before(counts, ["graph"], "component", "n_lines", "before").join(totals, "graph")
        .select("graph", "component", "n_nodes", "n_lines", F.least(share, F.lit(n_files - 1)).alias("file_no")), f"{out_dir}/files")
    lines.join(files.select("graph", "component", "file_no"), ["graph", "component"]) \
        .select("graph", "file_no", F.concat_ws(" ", "src", "dst").alias("value")) \
        .repartition("graph", "file_no").write.partitionBy("graph", "file_no").option("compression", "gzip").text(f"{out_dir}/text")
    return files
