"""Ready-to-run jobs over a folder of stored tables.

Each function takes a session and the folder holding the Parquet tables
(``links``, ``graph_catalog``, ``edge_lines``, ``graph_files``, ``lineitem``,
``orders``, ``events``), runs one job over the whole tables and returns its
result as a DataFrame. Jobs that write tables or keep intermediate state take
an output or work folder; by default they use a fresh folder under the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from linkcomp.operators import components as cc
from linkcomp.operators import edges as ops
from linkcomp.plans import edge_files as ef
from linkcomp.plans import exports
from linkcomp.plans import incremental as inc
from linkcomp.plans import link_structure as structure
from linkcomp.plans import named_graphs as ng
from linkcomp.plans import whole_graph as wg
from linkcomp.plans.business_graphs import (
    co_purchase_components,
    event_chain_components,
    order_chain_components,
)
from linkcomp.sources.tables import read_table
from linkcomp.workspace import fresh_work_dir, was_stopped

# The day from which links count as new for the incremental jobs (UTC).
UPDATE_CUTOFF = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
# Month starts used by monthly_component_growth (UTC).
GROWTH_FIRST_MONTH = dt.date(2026, 2, 1)
GROWTH_LAST_MONTH = dt.date(2026, 7, 1)
BOUNDED_ROUNDS = 2


def _links(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "links")


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "graph_catalog")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "edge_lines")


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "graph_files")


def _out(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return out_dir or fresh_work_dir(spark, job)


# -- whole links graph ---------------------------------------------------------------

def connected_components(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    return cc.connected_components(_links(spark, data_dir), work_dir=work_dir)


def bounded_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return cc.bounded_components(_links(spark, data_dir), BOUNDED_ROUNDS)


def convergence_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    return cc.convergence_trace(_links(spark, data_dir))


def component_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return cc.component_count(connected_components(spark, data_dir))


def linked_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return wg.linked_components(_links(spark, data_dir))


def preview_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return wg.preview_components(connected_components(spark, data_dir))


def edge_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return wg.edge_count(_links(spark, data_dir))


def node_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return wg.node_count(_links(spark, data_dir))


def preview_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return wg.preview_edges(_links(spark, data_dir))


def write_components_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         overwrite: bool = False) -> DataFrame:
    """Export the mapping of all links as CSV sorted by node; returns the file read back.
    Fails if ``out_dir`` exists, unless told to ``overwrite`` it."""
    path = _out(spark, out_dir, "components-csv")
    wg.write_components_csv(connected_components(spark, data_dir), path, mode="overwrite" if overwrite else "error")
    return spark.read.schema("node bigint, component bigint").option("header", True).csv(path)


def normalize_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.normalize_edges(_links(spark, data_dir))


def symmetrize_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.symmetrize_edges(_links(spark, data_dir))


def dedup_undirected(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.dedup_undirected(_links(spark, data_dir))


def adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.adjacency_lists(_links(spark, data_dir))


def neighborhood_min(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.neighborhood_min(_links(spark, data_dir))


def new_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct links whose reverse never occurs: the links checked against their own reverse."""
    return ops.unreciprocated_links(_links(spark, data_dir))


def link_to_min(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.link_to_min(_links(spark, data_dir))


def labels_from_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.labels_from_pairs(_links(spark, data_dir))


def reference_round_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return wg.reference_round_labels(_links(spark, data_dir), BOUNDED_ROUNDS)


# -- named graphs --------------------------------------------------------------------

def link_components(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    work_dir: str | None = None) -> DataFrame:
    """Per-graph labels; also written as CSV sorted by graph and node to ``out_dir``."""
    mapping = ng.stored_components(_links(spark, data_dir), work_dir=work_dir)
    wg.write_components_csv(mapping, _out(spark, out_dir, "link-components-csv"), mode="overwrite",
                            keys=("graph",))
    return mapping


def component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ng.component_sizes(_links(spark, data_dir))


def component_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return ng.component_size_histogram(_links(spark, data_dir))


def largest_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return ng.largest_components(_links(spark, data_dir))


def component_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return ng.component_members(_links(spark, data_dir))


def component_time_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return ng.component_time_span(_links(spark, data_dir))


def singleton_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ng.singleton_nodes(_links(spark, data_dir))


def node_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    return ng.node_degree(_links(spark, data_dir))


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return ng.degree_distribution(_links(spark, data_dir))


def top_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ng.top_hubs(_links(spark, data_dir))


def self_loop_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ng.self_loop_nodes(_links(spark, data_dir))


def cross_graph_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ng.cross_graph_nodes(_links(spark, data_dir))


def graph_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return ng.graph_label_audit(_links(spark, data_dir), _catalog(spark, data_dir))


def node_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return ng.node_first_seen(_links(spark, data_dir))


def approx_node_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return ng.approx_node_count(_links(spark, data_dir))


def approx_degree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ng.approx_degree_quantiles(_links(spark, data_dir))


def approx_component_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return ng.approx_component_count(_links(spark, data_dir))


def link_graph_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ng.link_graph_report(_links(spark, data_dir), _catalog(spark, data_dir))


def components_without_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ng.components_without_hubs(_links(spark, data_dir))


def component_hub_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    return ng.component_hub_dependence(_links(spark, data_dir))


def delivery_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ng.delivery_duplicate_report(_links(spark, data_dir))


def late_link_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ng.late_link_report(_links(spark, data_dir))


def links_as_of_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return ng.link_components(ng.links_as_of(_links(spark, data_dir), UPDATE_CUTOFF))


def monthly_component_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    cutoffs = ng.month_starts(GROWTH_FIRST_MONTH, GROWTH_LAST_MONTH)
    return structure.monthly_component_growth(_links(spark, data_dir), cutoffs)


# -- how graphs hold together ----------------------------------------------------------

def bridge_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return structure.bridge_links(_links(spark, data_dir))


def cut_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return structure.cut_nodes(_links(spark, data_dir))


def component_join_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return structure.component_join_links(_links(spark, data_dir))


def component_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return structure.component_paths(_links(spark, data_dir))


def component_diameter_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    return structure.component_diameter_bound(_links(spark, data_dir))


def component_stability_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return structure.component_stability_by_day(_links(spark, data_dir))


def component_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return structure.component_history(_links(spark, data_dir))


def monthly_link_forest(spark: SparkSession, data_dir: str, forest_dir: str | None = None) -> DataFrame:
    """The forest kept in ``forest_dir``, brought up to date month by month."""
    return structure.monthly_link_forest(_links(spark, data_dir), _out(spark, forest_dir, "link-forest"))


def compact_id_edge_list(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return exports.compact_id_edge_list(_links(spark, data_dir), _out(spark, out_dir, "compact-ids"))


def component_split_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return exports.component_split_export(_links(spark, data_dir), _out(spark, out_dir, "component-files"))


# -- incremental updates -------------------------------------------------------------

def incremental_component_upsert(spark: SparkSession, data_dir: str,
                                 store_dir: str | None = None) -> DataFrame:
    """Store the mapping of links received before the cut-off, then merge the rest."""
    before, after = inc.split_received(_links(spark, data_dir), UPDATE_CUTOFF)
    store = inc.build_component_store(before, _out(spark, store_dir, "component-store"))
    return inc.upsert_components(store, after, batch_id=f"received-from-{UPDATE_CUTOFF:%Y-%m-%d}")


def component_label_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    before, after = inc.split_received(_links(spark, data_dir), UPDATE_CUTOFF)
    return inc.contracted_update(ng.link_components(before), after)


def component_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    before, after = inc.split_received(_links(spark, data_dir), UPDATE_CUTOFF)
    return inc.component_merges(ng.link_components(before), after)


def link_edge_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and store the clean edge table (partitioned by graph) and its quarantine."""
    out = _out(spark, out_dir, "link-edge-table")
    return inc.build_edge_table(_links(spark, data_dir), _catalog(spark, data_dir),
                                f"{out}/edges", f"{out}/quarantine")


def link_edge_table_merge(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the edge table of links received before the cut-off, then merge the rest."""
    out = _out(spark, out_dir, "link-edge-store")
    links, catalog = _links(spark, data_dir), _catalog(spark, data_dir)
    before, after = inc.split_received(links, UPDATE_CUTOFF)
    store = inc.build_edge_store(before, catalog, f"{out}/edges", f"{out}/quarantine")
    return inc.merge_edge_batch(store, f"{out}/quarantine", after, catalog,
                                batch_id=f"received-from-{UPDATE_CUTOFF:%Y-%m-%d}")


# -- uploaded edge-list files --------------------------------------------------------

def parse_edge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ef.parsed_lines(_lines(spark, data_dir)).select("file", "line_no", "src", "dst", "malformed")


def read_edge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return ef.read_stored_edge_list(_lines(spark, data_dir), on_malformed="drop")


def malformed_line_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store well-formed lines as ``edges`` and the others as ``quarantine``, which is returned."""
    path = _out(spark, out_dir, "edge-lines")
    ef.split_quarantine(_lines(spark, data_dir), f"{path}/edges", f"{path}/quarantine")
    return spark.read.parquet(f"{path}/quarantine")


def edge_file_components(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         work_dir: str | None = None) -> DataFrame:
    """Per-file labels, also exported as CSV sorted by file and node.

    Given the same ``work_dir`` and ``out_dir``, a run that was stopped goes on from its last
    round, or writes the export that it had not finished. A finished export is an error."""
    path = _out(spark, out_dir, "edge-file-components-csv")
    mode = "append" if was_stopped(spark, path) else "error"
    return ef.export_file_components(_lines(spark, data_dir), path, mode=mode, work_dir=work_dir)


def edge_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ef.edge_file_report(_lines(spark, data_dir))


def edge_file_largest_component(spark: SparkSession, data_dir: str) -> DataFrame:
    return ef.edge_file_largest_component(_lines(spark, data_dir))


def graph_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ef.graph_report(_lines(spark, data_dir))


def edge_file_duplicate_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return ef.edge_file_duplicate_edges(_lines(spark, data_dir))


def edge_file_id_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return ef.edge_file_id_ranges(_lines(spark, data_dir))


def dataset_ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ef.dataset_ingest_summary(_lines(spark, data_dir), _files(spark, data_dir))


def edge_lines_catalog_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return ef.edge_lines_catalog_check(_lines(spark, data_dir), _files(spark, data_dir))
