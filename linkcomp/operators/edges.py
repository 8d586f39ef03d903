"""Edge-table operators: cleaning, reshaping and one-step neighbourhood jobs.

An edge table is any DataFrame with two id columns (``src`` and ``dst`` by
default). Links are undirected unless an operator says otherwise. NULL is never
a node and never links two nodes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkcomp.operators.components import id_column, oriented_pairs, own_shuffle


def _ids(edges: DataFrame, keys: Sequence[str], src: str, dst: str) -> DataFrame:
    return edges.select(*keys, id_column(edges, src).alias("src"), id_column(edges, dst).alias("dst"))


def normalize_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct ``(src, dst)`` pairs as BIGINT; direction, self-loops and NULLs kept."""
    return _ids(edges, (), src, dst).distinct()


def symmetrize_edges(edges: DataFrame, src: str = "src", dst: str = "dst",
                     keys: Sequence[str] = ()) -> DataFrame:
    """Every row and its reverse, repeats kept: exactly twice the rows, in one scan."""
    keys = list(keys)
    return _ids(edges, keys, src, dst).select(
        *keys,
        F.inline(F.array(
            F.struct(F.col("src").alias("src"), F.col("dst").alias("dst")),
            F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")),
        )),
    )


def dedup_undirected(edges: DataFrame, src: str = "src", dst: str = "dst",
                     keys: Sequence[str] = ()) -> DataFrame:
    """One row per undirected edge, ``src > dst``; self-loops and NULLs dropped."""
    return oriented_pairs(edges, keys, src, dst)


def undirected_neighbours(edges: DataFrame, src: str = "src", dst: str = "dst",
                          keys: Sequence[str] = ()) -> DataFrame:
    """``keys..., node, neighbour`` for every row with two non-null ids, both
    ways, repeats kept (self-loops give one row)."""
    keys = list(keys)
    ids = _ids(edges, keys, src, dst).where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    both = ids.select(
        *keys,
        F.inline(F.array(
            F.struct(F.col("src").alias("node"), F.col("dst").alias("neighbour")),
            F.struct(F.col("dst").alias("node"), F.col("src").alias("neighbour")),
        )),
    )
    return both


def adjacency_lists(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, neighbors``: each non-null id with its distinct non-null partners
    in either column, ascending. The node itself is listed only for a
    self-loop; a node with only NULL partners gets an empty list.

    Pairs are de-duplicated before grouping, so each list is built from
    distinct values only (no list is cut, however large).
    """
    ids = _ids(edges, (), src, dst)
    pairs = undirected_neighbours(edges, src, dst).distinct()
    nodes = (
        ids.select(F.explode(F.array("src", "dst")).alias("node"))
        .where(F.col("node").isNotNull())
        .distinct()
    )
    lists = pairs.groupBy("node").agg(F.sort_array(F.collect_list("neighbour")).alias("neighbors"))
    return (
        nodes.join(lists, "node", "left")
        .select("node", F.coalesce("neighbors", F.array().cast("array<bigint>")).alias("neighbors"))
    )


def neighborhood_min(edges: DataFrame, src: str = "src", dst: str = "dst",
                     keys: Sequence[str] = ()) -> DataFrame:
    """``keys..., node, min_id``: the smallest of each node and its neighbours.

    One ``min`` aggregation over both directions; it combines map-side, so a
    hub costs one value per task, not its whole neighbour list.
    """
    keys = list(keys)
    ids = _ids(edges, keys, src, dst)
    halves = ids.select(
        *keys,
        F.inline(F.array(
            F.struct(F.col("src").alias("node"), F.col("dst").alias("other")),
            F.struct(F.col("dst").alias("node"), F.col("src").alias("other")),
        )),
    ).where(F.col("node").isNotNull())
    return halves.groupBy(*keys, "node").agg(
        F.least(F.col("node"), F.min("other")).alias("min_id")
    )


def new_edges(edges: DataFrame, previous: DataFrame, bag: bool = False,
              src: str = "src", dst: str = "dst") -> DataFrame:
    """Pairs of ``edges`` missing from ``previous``.

    Set semantics by default (distinct pairs, NULL-free, anti join); with
    ``bag=True`` a multiset difference (``EXCEPT ALL``).
    """
    a = _ids(edges, (), src, dst)
    b = _ids(previous, (), src, dst)
    if bag:
        return a.exceptAll(b)
    a = a.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct()
    return a.join(b, ["src", "dst"], "left_anti")


def unreciprocated_links(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct ``(src, dst)`` pairs whose reverse never occurs; self-loops excluded."""
    ids = _ids(edges, (), src, dst).where(
        F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst"))
    ).distinct()
    reversed_ = ids.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return ids.join(reversed_, ["src", "dst"], "left_anti")


def link_to_min(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """One label-propagation step over the undirected graph.

    For each node ``u`` with neighbourhood minimum ``m`` (over ``u`` and its
    neighbours) emit ``(m, x)`` for ``x = u`` and every neighbour ``x != m``.
    Distinct pairs, so ``src < dst``. Rows with a NULL id are ignored.
    """
    sym = undirected_neighbours(edges, src, dst)
    low = sym.groupBy("node").agg(F.least(F.col("node"), F.min("neighbour")).alias("m")).withColumn("node", own_shuffle("node"))
    return (
        sym.join(low, "node")
        .select(F.inline(F.array(
            F.struct(F.col("m").alias("src"), F.col("neighbour").alias("dst")),
            F.struct(F.col("m").alias("src"), F.col("node").alias("dst")),
        )))
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )


def labels_from_pairs(pairs: DataFrame, label: str = "src", member: str = "dst",
                      keys: Sequence[str] = ()) -> DataFrame:
    """``keys..., node, component`` from (label, member) pairs: each id's
    smallest label, where an id that is a label also labels itself."""
    keys = list(keys)
    ids = pairs.select(*keys, id_column(pairs, label).alias("l"), id_column(pairs, member).alias("m"))
    ids = ids.where(F.col("l").isNotNull() & F.col("m").isNotNull())
    return (
        ids.select(
            *keys,
            F.inline(F.array(
                F.struct(F.col("m").alias("node"), F.col("l").alias("label")),
                F.struct(F.col("l").alias("node"), F.col("l").alias("label")),
            )),
        )
        .groupBy(*keys, "node")
        .agg(F.min("label").alias("component"))
    )


def propagation_rounds(edges: DataFrame, rounds: int, src: str = "src",
                       dst: str = "dst") -> DataFrame:
    """Label pairs after ``rounds`` applications of :func:`link_to_min`,
    starting from the distinct non-null pairs. Stops early, returning that
    round's pairs, once a round adds no pair the state lacked.

    Each step's output is written with ``checkpoint`` so the plan does not
    grow with the number of rounds.
    """
    if rounds < 1:
        raise ValueError("rounds must be at least 1")
    state = _ids(edges, (), src, dst).where(
        F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct()
    for _ in range(rounds):
        nxt = link_to_min(state).checkpoint()
        if nxt.join(state, ["src", "dst"], "left_anti").isEmpty():
            return nxt
        state = nxt
    return state
