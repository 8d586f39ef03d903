"""Connected components of undirected graphs, as distributed DataFrame jobs.

Every node is labelled with the smallest id, in signed 64-bit order, of the
nodes it is joined to by a path. Graphs may be split by key columns (a graph
name, a file): each key value is its own graph and equal ids under different
keys stay apart.

Final labels come from :mod:`~linkcomp.operators.contraction`. Partial labels after some rounds,
and the trace of a run, come from alternating *large-star* and *small-star* rounds (Kiveris,
Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in
MapReduce and Beyond", SoCC 2014). The state is a set of pairs
``(src, dst)`` with ``src > dst``, both in one component; it never grows.
Writing ``low(x)`` for the smallest ``dst`` paired with ``src = x`` (or ``x``
if there is none):

* large star replaces each pair ``(u, v)`` with ``(u, low(v))``;
* small star emits ``(u, low(u))`` for each ``u`` and ``(v, low(u))`` for each
  pair ``(u, v)`` with ``v != low(u)``, without repeats.

A round is one of each. The run stops when a round leaves the state unchanged,
which shows in its checksum; each node then points at its component's smallest
id. Each half-round is one ``min`` aggregation (combined map-side) and one
equi-join, so no node's neighbours are ever gathered into one row. Both sides of
each join have a shuffle of their own, so adaptive execution can split the rows
of a hub over several tasks.

Each round's state is written as Parquet into a work folder (by default a
fresh folder under ``spark.checkpoint.dir``). That cuts the plan between
rounds, gives the optimizer true sizes, survives lost executors, and lets a
stopped run resume from its last finished round.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkcomp.functions.ids import parse_id
from linkcomp.operators.contraction import LINKS_AT_ONCE, combined, contracted, smallest_ids
from linkcomp.workspace import fresh_work_dir, is_finished, table_exists

DEFAULT_MAX_ITERS = 50


class ComponentsDidNotConverge(RuntimeError):
    """Raised when the round cap is reached before the labels settle."""


def id_column(df: DataFrame, name: str) -> Column:
    """``name`` as a BIGINT id column. Integer columns are widened; string
    columns must hold plain integers (anything else becomes NULL)."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return F.col(name).cast("bigint")
    if isinstance(dtype, T.StringType):
        return parse_id(F.trim(F.col(name)))
    if isinstance(dtype, T.NullType):
        return F.lit(None).cast("bigint")
    raise TypeError(f"column {name!r} has type {dtype.simpleString()}; ids must be integers")


def own_shuffle(column: str) -> Column:
    """``column`` as an expression of the same value that hides how its rows are partitioned.

    An aggregate that is joined on its grouping key goes into the join without a
    shuffle in between, and adaptive execution then can't split a hot key there."""
    return F.col(column).bitwiseXOR(F.lit(0))


def checksum(columns: Sequence[str]) -> Column:
    """An aggregate that tells two sets of rows apart, whatever their order."""
    return F.coalesce(F.sum(F.xxhash64(*columns).cast("decimal(20,0)")), F.lit(0)).cast("string")


def endpoint_nodes(edges: DataFrame, keys: Sequence[str] = (), src: str = "src",
                   dst: str = "dst") -> DataFrame:
    """Distinct non-null ids over both endpoint columns: ``keys..., node``."""
    keys = list(keys)
    return (
        edges.select(*keys, F.explode(F.array(id_column(edges, src), id_column(edges, dst))).alias("node"))
        .where(F.col("node").isNotNull())
        .distinct()
    )


def oriented_links(edges: DataFrame, keys: Sequence[str] = (), src: str = "src",
                   dst: str = "dst") -> DataFrame:
    """The rows that link two different non-null ids, repeats included,
    oriented ``src > dst``: ``keys..., src, dst``."""
    keys = list(keys)
    a, b = id_column(edges, src), id_column(edges, dst)
    return (
        edges.select(*keys, a.alias("a"), b.alias("b"))
        .where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
        .select(*keys, F.greatest("a", "b").alias("src"), F.least("a", "b").alias("dst"))
    )


def oriented_pairs(edges: DataFrame, keys: Sequence[str] = (), src: str = "src",
                   dst: str = "dst") -> DataFrame:
    """:func:`oriented_links`, each undirected edge once."""
    return oriented_links(edges, keys, src, dst).distinct()


def large_star(state: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Replace each pair ``(u, v)`` with ``(u, low(v))``. May repeat pairs."""
    keys = list(keys)
    low = (
        state.groupBy(*keys, "src").agg(F.min("dst").alias("low"))
        .select(*keys, own_shuffle("src").alias("dst"), "low")
    )
    return (
        state.join(low, [*keys, "dst"], "left")
        .select(*keys, "src", F.coalesce("low", "dst").alias("dst"))
    )


def small_star(state: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Point each node and its smaller neighbours at the node's lowest
    neighbour. Distinct pairs, ``src > dst``."""
    keys = list(keys)
    low = state.groupBy(*keys, "src").agg(F.min("dst").alias("low")).withColumn("src", own_shuffle("src"))
    return (
        state.join(low, [*keys, "src"])
        .select(
            *keys,
            F.inline(F.array(
                F.struct(F.col("src").alias("src"), F.col("low").alias("dst")),
                F.struct(F.col("dst").alias("src"), F.col("low").alias("dst")),
            )),
        )
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )


@dataclass
class RoundRecord:
    """What a round left. ``new_pairs`` is None where changes were not counted."""

    iteration: int
    new_pairs: int | None
    n_pairs: int
    converged: bool
    checksum: str
    input: str


_RECORD = "iteration int, new_pairs bigint, n_pairs bigint, converged boolean, checksum string, input string"


class ComponentsRun:
    """One run of the component rounds over an edge table.

    ``work_dir`` holds ``nodes`` (every non-null endpoint), two state slots
    that alternate between rounds, and, when the caller names the folder,
    ``progress`` (one record per finished round). A new run over a named
    ``work_dir`` with progress resumes after the last finished round, or starts
    again if the edges are not those of that run. Without a named folder the run
    uses a fresh one under the checkpoint root. ``count_changes`` also counts the
    pairs that each round adds, at the cost of one more join.
    """

    def __init__(self, edges: DataFrame, keys: Sequence[str] = (), src: str = "src",
                 dst: str = "dst", work_dir: str | None = None, count_changes: bool = False):
        self.count_changes = count_changes
        self.spark = edges.sparkSession
        self.edges = edges
        self.keys = list(keys)
        self.src, self.dst = src, dst
        self._resumable = work_dir is not None
        self.work_dir = (work_dir or fresh_work_dir(self.spark, "components")).rstrip("/")
        self.records: list[RoundRecord] = []
        self._prepared = False

    # -- storage layout -------------------------------------------------------
    def _slot(self, iteration: int) -> str:
        return f"{self.work_dir}/state-{iteration % 2}"

    @property
    def _nodes_path(self) -> str:
        return f"{self.work_dir}/nodes"

    @property
    def _progress_path(self) -> str:
        return f"{self.work_dir}/progress"

    def _state(self, iteration: int) -> DataFrame:
        return self.spark.read.parquet(self._slot(iteration))

    def _load_progress(self) -> None:
        if not self._resumable or not table_exists(self.spark, self._progress_path):
            return
        fields = [name.split()[0] for name in _RECORD.split(", ")]
        rows = self.spark.read.parquet(self._progress_path).select(*fields).orderBy("iteration").collect()
        # Rounds of an earlier run over other edges may lie behind this run's.
        self.records = [RoundRecord(*r) for r in rows if r.input == self._input]
        if not self.records or self.records[0].iteration != 0:
            self.records = []

    def _save_progress(self, rec: RoundRecord) -> None:
        self.records.append(rec)
        if not self._resumable:
            # A fresh folder cannot be found again by a later run, so its
            # progress only needs to live in memory.
            return
        row = self.spark.createDataFrame([astuple(rec)], _RECORD)
        row.coalesce(1).write.mode("overwrite").parquet(
            f"{self._progress_path}/round={rec.iteration:03d}"
        )

    # -- the rounds -----------------------------------------------------------
    def prepare(self) -> None:
        """Store the node set and the oriented pairs."""
        if self._prepared:
            return
        columns = [*self.keys, self.src, self.dst]
        self._input = ""
        if self._resumable:
            total = self.edges.agg(F.count(F.lit(1)).alias("n"), checksum(columns).alias("sum")).first()
            self._input = f"{total.n} {total.sum}"
        self._load_progress()
        if not self.records:
            endpoint_nodes(self.edges, self.keys, self.src, self.dst).write.mode(
                "overwrite").parquet(self._nodes_path)
            metrics = Observation("components_round_0")
            (
                oriented_pairs(self.edges, self.keys, self.src, self.dst)
                .observe(metrics, F.count(F.lit(1)).alias("n_pairs"), checksum([*self.keys, "src", "dst"]).alias("sum"))
                .write.mode("overwrite").parquet(self._slot(0))
            )
            m = metrics.get
            self._save_progress(RoundRecord(0, m["n_pairs"], m["n_pairs"], False, m["sum"], self._input))
        self._prepared = True

    @property
    def last_iteration(self) -> int:
        return self.records[-1].iteration

    @property
    def converged(self) -> bool:
        return bool(self.records) and self.records[-1].converged

    def step(self) -> RoundRecord:
        """Run one large-star + small-star round and record whether it changed the state.

        Count and checksum of the new state are observed metrics of its write."""
        k = self.last_iteration + 1
        previous = self._state(k - 1)
        cols = [*self.keys, "src", "dst"]
        metrics = Observation(f"components_round_{k}")
        # Stored in between, as the small star reads the large star's pairs twice.
        half = f"{self.work_dir}/half"
        large_star(previous, self.keys).write.mode("overwrite").parquet(half)
        state = small_star(self.spark.read.parquet(half), self.keys)
        is_new = F.lit(None).cast("boolean")
        if self.count_changes:
            state = state.join(previous.withColumn("_old", F.lit(True)), cols, "left")
            is_new = F.col("_old").isNull()
        (
            state.observe(metrics, F.count(F.lit(1)).alias("n_pairs"), checksum(cols).alias("sum"),
                          F.count(F.when(is_new, 1)).alias("new_pairs"))
            .select(*cols)
            .write.mode("overwrite").parquet(self._slot(k))
        )
        m, last = metrics.get, self.records[-1]
        rec = RoundRecord(
            k, m["new_pairs"] if self.count_changes else None, m["n_pairs"],
            (m["n_pairs"], m["sum"]) == (last.n_pairs, last.checksum), m["sum"], self._input,
        )
        self._save_progress(rec)
        return rec

    def run(self, max_iters: int) -> "ComponentsRun":
        """Run rounds until the state stops changing or ``max_iters`` rounds have run."""
        if max_iters < 1:
            raise ValueError("the round budget must be at least 1")
        self.prepare()
        while not self.converged and self.last_iteration < max_iters:
            self.step()
        return self

    # -- results --------------------------------------------------------------
    def labels(self, keep_isolated: bool = True) -> DataFrame:
        """``keys..., node, component`` from the latest state. After
        convergence ``component`` is final; before, it is some smaller id of the
        same component (or the node itself)."""
        k = self.keys
        state = self._state(self.last_iteration)
        if not self.converged:
            state = state.groupBy(*k, "src").agg(F.min("dst").alias("dst"))
        if keep_isolated:
            nodes = self.spark.read.parquet(self._nodes_path)
            return (
                nodes.join(state.withColumnRenamed("src", "node"), [*k, "node"], "left")
                .select(*k, "node", F.coalesce("dst", "node").alias("component"))
            )
        members = state.select(*k, F.col("src").alias("node"), F.col("dst").alias("component"))
        roots = state.select(*k, F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
        if self.converged:
            return members.unionByName(roots)
        # Before convergence a root of one pair may be a member of another.
        return (
            members.unionByName(roots)
            .groupBy(*k, "node").agg(F.min("component").alias("component"))
        )

    def pairs_by_node(self) -> DataFrame:
        """``keys..., node, n_pairs``: how many smaller neighbours each node has in the latest state."""
        pairs = self._state(self.last_iteration).groupBy(*self.keys, F.col("src").alias("node")).agg(
            F.count(F.lit(1)).alias("n_pairs"))
        return self.spark.read.parquet(self._nodes_path).join(pairs, [*self.keys, "node"], "left").na.fill(0, ["n_pairs"])

    def trace(self) -> DataFrame:
        """``iteration, new_pairs, converged``: one row per round run."""
        rows = [(r.iteration, r.new_pairs, r.converged) for r in self.records if r.iteration >= 1]
        return self.spark.createDataFrame(rows, "iteration int, new_pairs bigint, converged boolean")


def connected_components(edges: DataFrame, *, keys: Sequence[str] = (), src: str = "src",
                         dst: str = "dst", max_iters: int = DEFAULT_MAX_ITERS,
                         keep_isolated: bool = True, work_dir: str | None = None,
                         only: DataFrame | None = None) -> DataFrame:
    """Label every node with the smallest id connected to it.

    Nodes are all non-null ids in ``src`` or ``dst`` (per ``keys`` value); a row
    with two non-null ids joins them. Direction, repeats and self-loops change
    nothing. With ``keep_isolated=False`` nodes linked to no other node are left
    out. Raises :class:`ComponentsDidNotConverge` if links are left after
    ``max_iters`` rounds of :mod:`~linkcomp.operators.contraction`. A run that was stopped
    goes on from its last finished round, given the same ``work_dir`` and edges.
    With ``only`` (``keys..., node``), all nodes are joined but just these get a row.
    Returns ``keys..., node, component``.
    """
    if max_iters < 1:
        raise ValueError("the round budget must be at least 1")
    spark, keys = edges.sparkSession, list(keys)
    a, b = id_column(edges, src), id_column(edges, dst)
    links = edges.select(*keys, F.coalesce(a, b).alias("src"), F.coalesce(b, a).alias("dst")).where(
        "src is not null" if keep_isolated else "src != dst")
    if work_dir is None:
        folder = fresh_work_dir(spark, "components")
    else:
        total = links.agg(F.count(F.lit(1)).alias("n"), checksum([*keys, "src", "dst"]).alias("sum")).first()
        folder = f"{work_dir.rstrip('/')}/{total.n}-{total.sum}"

    def stored(df: DataFrame, name: str) -> tuple[DataFrame, int]:
        path, left = f"{folder}/{name}", Observation()
        if work_dir is not None and is_finished(spark, path):
            table = spark.read.parquet(path)
            return table, table.where("not done").count()
        df.observe(left, F.count(F.when(~F.col("done"), 1)).alias("n")).write.mode("overwrite").parquet(path)
        return spark.read.parquet(path), left.get["n"]

    rounds, left = [], 1
    while left:
        if len(rounds) == max_iters:
            raise ComponentsDidNotConverge(f"{left} links left after {max_iters} rounds")
        step = combined(links.coalesce(1), keys).withColumn("done", F.lit(True)) if rounds and left <= LINKS_AT_ONCE \
            else contracted(links, keys, smallest=not rounds)
        table, left = stored(step, f"labels-{len(rounds)}")
        rounds.append(table.where("done").drop("done"))
        links = table.where("not done").drop("done")

    labels = None
    for nodes in reversed(rounds[1:]):
        if labels is not None:
            further = labels.select(*keys, F.col("src").alias("dst"), F.col("dst").alias("last"))
            nodes = nodes.join(further, [*keys, "dst"], "left").select(*keys, "src", F.coalesce("last", "dst").alias("dst"))
        labels = nodes
    nodes = rounds[0]
    if only is not None:
        nodes = nodes.join(only.select(*keys, F.col("node").alias("src")), [*keys, "src"], "left_semi")
    component = F.col("dst")
    if labels is not None:
        # Stored in between, as the smallest ids are both summed up and joined back.
        names, _ = stored(labels.withColumn("done", F.lit(True)), "names")
        names, _ = stored(smallest_ids(names, keys).withColumn("done", F.lit(True)), "components")
        nodes, component = nodes.join(names, [*keys, "dst"], "left"), F.coalesce("component", "dst")
    # Rows whose keys are NULL are joined to nothing and keep their own id.
    for key in keys:
        if keep_isolated:
            component = F.when(F.col(key).isNull(), F.col("src")).otherwise(component)
        else:
            nodes = nodes.where(F.col(key).isNotNull())
    return nodes.select(*keys, F.col("src").alias("node"), component.alias("component"))


def bounded_components(edges: DataFrame, rounds: int, *, keys: Sequence[str] = (),
                       src: str = "src", dst: str = "dst", keep_isolated: bool = True,
                       work_dir: str | None = None) -> DataFrame:
    """Labels after at most ``rounds`` rounds, without failing.

    Each label is an id of the node's own component no larger than the node;
    a component's smallest node is labelled with itself. If the run settles
    within the budget the labels are final.
    """
    return ComponentsRun(edges, keys, src, dst, work_dir).run(rounds).labels(keep_isolated)


def convergence_trace(edges: DataFrame, *, keys: Sequence[str] = (), src: str = "src",
                      dst: str = "dst", max_iters: int = DEFAULT_MAX_ITERS,
                      work_dir: str | None = None) -> DataFrame:
    """Per round: how many pairs it produced that the previous state lacked,
    and whether the run converged (true only on the last row, if it did)."""
    return ComponentsRun(edges, keys, src, dst, work_dir, count_changes=True).run(max_iters).trace()


def component_count(mapping: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Number of components of a node → component mapping (per key):
    the nodes that are their own label."""
    keys = list(keys)
    roots = mapping.where(F.col("node") == F.col("component"))
    if keys:
        return roots.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_components"))
    return roots.agg(F.count(F.lit(1)).alias("n_components"))
