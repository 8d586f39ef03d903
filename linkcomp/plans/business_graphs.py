"""Graphs read off business tables, and their components.

* co-purchase: parts bought in bulk (quantity 46 or more) in the same order
  are linked; components are groups of parts bought together, directly or not.
* order chains: each customer's orders, in date order, linked one to the next.
* event chains: each user's events, in time order, linked one to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkcomp.operators.components import connected_components
from linkcomp.operators.running_totals import previous_row
from linkcomp.sources.tables import read_table

BULK_QUANTITY = 46


def co_purchase_edges(lineitem: DataFrame, min_quantity: float = BULK_QUANTITY) -> DataFrame:
    """Links from each order's smallest part to its others, among bulk lines.

    They join the same parts as all pairs of an order would, with a row per part.
    The bulk filter is pushed into the scan, so only bulk lines are shuffled.
    """
    bulk = (
        lineitem.where((F.col("l_quantity") >= min_quantity) & F.col("l_partkey").isNotNull()
                       & F.col("l_orderkey").isNotNull())
        .select("l_orderkey", F.col("l_partkey").cast("bigint").alias("part"))
        .distinct()
    )
    first = bulk.groupBy("l_orderkey").agg(F.min("part").alias("src"))
    return bulk.join(first, "l_orderkey").where(F.col("part") > F.col("src")).select("src", F.col("part").alias("dst"))


def sequence_edges(df: DataFrame, group: str, order: list[str], node: str) -> DataFrame:
    """Link each row's ``node`` to the previous row's within ``group``
    (NULL forms a group of its own), ordered by ``order`` ascending, NULL first."""
    rows = df.select(group, *[c for c in order if c != node], node).where(F.col(node).isNotNull())
    return previous_row(rows, group, order, node, "before").where("before is not null").select(
        F.col("before").cast("bigint").alias("src"), F.col(node).cast("bigint").alias("dst"))


def co_purchase_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component (smallest part key) of every part on a co-purchase edge."""
    edges = co_purchase_edges(read_table(spark, data_dir, "lineitem"))
    return connected_components(edges)


def order_chain_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of customers' consecutive-order chains (orders on a link)."""
    orders = read_table(spark, data_dir, "orders")
    edges = sequence_edges(orders, "o_custkey", ["o_orderdate", "o_orderkey"], "o_orderkey")
    return connected_components(edges)


def event_chain_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of users' time-ordered event chains (events on a link)."""
    events = read_table(spark, data_dir, "events")
    edges = sequence_edges(events, "user_id", ["ts", "event_id"], "event_id")
    return connected_components(edges)
