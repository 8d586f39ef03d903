"""Keeping per-graph results up to date as new links arrive.

Two stored tables are maintained batch by batch, each update giving exactly
what a full recomputation over all rows would give:

* the component mapping (``graph, node, component``), and
* the clean undirected edge table (``graph, src, dst, n_rows,
  first_added_at, first_received_at``) with its quarantine of rejected rows.

Component updates only touch what the new rows reach. Each stored component is
contracted to its label (its smallest id), the new rows are rewritten onto
those labels, and the component rounds run on that small graph alone. Labels
that drop, and nodes seen for the first time, are the only rows written; every
other stored row stays where it is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkcomp.functions.ids import normalized_graph
from linkcomp.operators.components import connected_components, own_shuffle
from linkcomp.plans.named_graphs import link_components, named_links
from linkcomp.sources.versioned import VersionedTable


# -- component mapping ---------------------------------------------------------------

def contracted_update_by_key(mapping: DataFrame, new_edges: DataFrame, key: str,
                             work_dir: str | None = None) -> DataFrame:
    """Relabelling caused by ``new_edges`` (``key, src, dst``) on a stored
    mapping (``key, node, component``): ``key, node, old_component,
    new_component`` for every stored node whose label drops and every node seen
    for the first time (``old_component`` NULL)."""
    new = new_edges.select(key, "src", "dst")
    labels = mapping.select(key, "node", "component")

    def onto_labels(col: str) -> DataFrame:
        return labels.select(key, F.col("node").alias(col), F.col("component").alias(f"{col}_label"))

    contracted = (
        new.join(onto_labels("src"), [key, "src"], "left")
        .join(onto_labels("dst"), [key, "dst"], "left")
        .select(
            key,
            F.coalesce("src_label", "src").alias("src"),
            F.coalesce("dst_label", "dst").alias("dst"),
        )
    )
    merged = connected_components(contracted, keys=[key], work_dir=work_dir)
    # Stored labels that now point at a smaller label.
    relabel = (
        merged.join(labels.select(key, F.col("component").alias("node")).distinct(), [key, "node"])
        .where(F.col("component") < F.col("node"))
        .select(key, own_shuffle("node").alias("old_component"), F.col("component").alias("new_component"))
    )
    # A large component is one key here, whose rows can be split over tasks.
    changed = labels.withColumnRenamed("component", "old_component").join(relabel, [key, "old_component"])
    # Nodes of the new rows that the store does not have yet.
    endpoints = (
        new.select(key, F.explode(F.array("src", "dst")).alias("node"))
        .where(F.col("node").isNotNull()).distinct()
    )
    fresh = (
        endpoints.join(labels, [key, "node"], "left_anti")
        .join(merged, [key, "node"])
        .select(key, "node", F.lit(None).cast("bigint").alias("old_component"),
                F.col("component").alias("new_component"))
    )
    return changed.select(key, "node", "old_component", "new_component").unionByName(fresh)


def contracted_update(mapping: DataFrame, new_links: DataFrame,
                      work_dir: str | None = None) -> DataFrame:
    """:func:`contracted_update_by_key` for link rows of named graphs."""
    edges = named_links(new_links).select("graph", "src", "dst")
    return contracted_update_by_key(mapping, edges, "graph", work_dir)


def upsert_components(store: VersionedTable, new_links: DataFrame, batch_id: str,
                      work_dir: str | None = None) -> DataFrame:
    """Apply one batch of new links to a stored mapping (once per ``batch_id``)
    and return the current mapping."""
    if store.applied(batch_id):
        return store.read()
    delta = contracted_update(store.read(), new_links, work_dir).select(
        "graph", "node", F.col("new_component").alias("component"))
    store.upsert(delta, ["graph", "node"], batch_id)
    return store.read()


def build_component_store(links: DataFrame, root: str, batch_id: str = "initial",
                          work_dir: str | None = None) -> VersionedTable:
    """Compute the mapping of ``links`` and store it as the first version."""
    store = VersionedTable(links.sparkSession, root)
    if not store.applied(batch_id):
        store.commit(link_components(links, work_dir=work_dir), batch_id)
    return store


def component_merges(before: DataFrame, new_links: DataFrame,
                     work_dir: str | None = None) -> DataFrame:
    """``graph, component, n_merged, n_nodes_before, n_nodes``: components of
    the updated graph that joined two or more stored components."""
    changes = contracted_update(before, new_links, work_dir)
    after = (
        before.join(changes.select("graph", "node", "new_component"), ["graph", "node"], "left")
        .select("graph", "node", F.col("component").alias("old_component"),
                F.coalesce("new_component", "component").alias("component"))
        .unionByName(changes.where(F.col("old_component").isNull()).select(
            "graph", "node", "old_component", F.col("new_component").alias("component")))
    )
    touched = changes.select("graph", F.col("new_component").alias("component")).distinct() \
        .withColumn("component", own_shuffle("component"))
    return (
        after.join(touched, ["graph", "component"])
        .groupBy("graph", "component").agg(
            F.countDistinct("old_component").alias("n_merged"),
            F.count("old_component").alias("n_nodes_before"),
            F.count(F.lit(1)).alias("n_nodes"),
        )
        .where(F.col("n_merged") >= 2)
    )


# -- clean edge table ----------------------------------------------------------------

EDGE_TABLE_COLUMNS = ["graph", "src", "dst", "n_rows", "first_added_at", "first_received_at"]


def screen_links(links: DataFrame, catalog: DataFrame) -> DataFrame:
    """Links with ``graph`` normalized and ``reason`` set for rows that cannot
    be used (``null_src``, ``null_dst``, ``null_graph``, ``unknown_graph``)."""
    names = catalog.select(F.col("graph").alias("_name")).distinct()
    g = links.withColumn("raw_graph", F.col("graph")).withColumn("graph", normalized_graph("graph"))
    g = g.join(names, g.graph == names._name, "left")
    reason = (
        F.when(F.col("src").isNull(), "null_src")
        .when(F.col("dst").isNull(), "null_dst")
        .when(F.col("graph").isNull(), "null_graph")
        .when(F.col("_name").isNull(), "unknown_graph")
    )
    return g.withColumn("reason", reason).drop("_name")


def aggregate_edges(kept: DataFrame) -> DataFrame:
    """One row per oriented (graph, src >= dst) pair with counts and first times."""
    return (
        kept.select("graph", F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"),
                    "added_at", "received_at")
        .groupBy("graph", "src", "dst").agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("added_at").alias("first_added_at"),
            F.min("received_at").alias("first_received_at"),
        )
    )


def link_edge_table(links: DataFrame, catalog: DataFrame) -> DataFrame:
    """The clean edge table of ``links`` (not stored)."""
    return aggregate_edges(screen_links(links, catalog).where(F.col("reason").isNull()))


def rejected_links(links: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows that cannot be used, as delivered, with their ``reason``."""
    return (
        screen_links(links, catalog).where(F.col("reason").isNotNull())
        .select("src", "dst", F.col("raw_graph").alias("graph"), "added_at", "received_at", "reason")
    )


def build_edge_table(links: DataFrame, catalog: DataFrame, table_dir: str,
                     quarantine_dir: str) -> DataFrame:
    """Write the clean edge table (partitioned by graph) and the quarantine,
    replacing both as a whole; returns the table as stored."""
    table = link_edge_table(links, catalog)
    table.write.mode("overwrite").partitionBy("graph").parquet(table_dir)
    rejected_links(links, catalog).write.mode("overwrite").parquet(quarantine_dir)
    # With its schema: folder names alone would turn a graph named 007 into the number 7.
    return links.sparkSession.read.schema(table.schema).parquet(table_dir).select(*EDGE_TABLE_COLUMNS)


def merge_edge_batch(store: VersionedTable, quarantine_dir: str, links: DataFrame,
                     catalog: DataFrame, batch_id: str) -> DataFrame:
    """Upsert one batch of links into a stored edge table (once per
    ``batch_id``), appending its rejected rows to the quarantine; returns the
    current table."""
    if store.applied(batch_id):
        return store.read().select(*EDGE_TABLE_COLUMNS)
    rejected_links(links, catalog).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
        f"{quarantine_dir.rstrip('/')}/batch={batch_id}")
    stored = store.read().select(*EDGE_TABLE_COLUMNS)
    incoming = link_edge_table(links, catalog)
    key = ["graph", "src", "dst"]
    s, n = stored.alias("s"), incoming.alias("n")
    changed = (
        n.join(s, key, "left")
        .select(
            *key,
            (F.col("n.n_rows") + F.coalesce(F.col("s.n_rows"), F.lit(0))).alias("n_rows"),
            F.least("n.first_added_at", "s.first_added_at").alias("first_added_at"),
            F.least("n.first_received_at", "s.first_received_at").alias("first_received_at"),
        )
    )
    store.upsert(changed, key, batch_id)
    return store.read().select(*EDGE_TABLE_COLUMNS)


def build_edge_store(links: DataFrame, catalog: DataFrame, root: str, quarantine_dir: str,
                     batch_id: str = "initial") -> VersionedTable:
    """Store the edge table of ``links`` as the first version of a versioned table."""
    store = VersionedTable(links.sparkSession, root, partition_by=["graph"])
    if not store.applied(batch_id):
        rejected_links(links, catalog).withColumn("batch_id", F.lit(batch_id)).write.mode(
            "overwrite").parquet(f"{quarantine_dir.rstrip('/')}/batch={batch_id}")
        store.commit(link_edge_table(links, catalog), batch_id)
    return store


# -- cut-offs ------------------------------------------------------------------------

def split_received(links: DataFrame, cutoff: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """(rows received before ``cutoff``, rows received from it on)."""
    c = F.lit(cutoff)
    return links.where(F.col("received_at") < c), links.where(F.col("received_at") >= c)

