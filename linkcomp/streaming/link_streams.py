"""Structured Streaming jobs over arriving link messages and edge-list lines.

Each job takes a streaming DataFrame (for instance ``spark.readStream`` over a
landing folder of Parquet files), an output folder and a checkpoint folder.
The checkpoint makes a stopped job restart where it left off: rows are neither
lost nor counted twice. Sinks either overwrite a whole small result per
micro-batch (``complete`` mode) or apply each micro-batch to a versioned table
keyed by the batch id, so a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkcomp.functions.ids import normalized_graph
from linkcomp.plans.incremental import contracted_update_by_key
from linkcomp.sources.edge_text import classify_lines
from linkcomp.sources.versioned import VersionedTable


def _overwrite_to(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def _named(stream: DataFrame) -> DataFrame:
    return stream.withColumn("graph", normalized_graph("graph")).where(F.col("graph").isNotNull())


# -- daily counts --------------------------------------------------------------------

def start_daily_link_counts(stream: DataFrame, out_dir: str, checkpoint_dir: str,
                            available_now: bool = True) -> list[StreamingQuery]:
    """Count rows and distinct undirected links per (graph, creation day).

    Two queries share the source: one counts rows, the other first drops
    repeated (graph, day, pair) rows with streaming de-duplication and then
    counts. Late rows update the day they belong to. Read the result with
    :func:`daily_link_counts_result`.
    """
    # The day in UTC, whatever the session's time zone.
    day = F.date_from_unix_date(F.floor(F.unix_micros("added_at") / 86_400_000_000).cast("int"))
    named = _named(stream).withColumn("day", day)
    rows = named.groupBy("graph", "day").agg(F.count(F.lit(1)).alias("n_rows"))
    links = (
        named.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
        .select("graph", "day", F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
        .dropDuplicates(["graph", "day", "a", "b"])
        .groupBy("graph", "day").agg(F.count(F.lit(1)).alias("n_links"))
    )
    out, ck = out_dir.rstrip("/"), checkpoint_dir.rstrip("/")
    queries = []
    for name, df in (("rows", rows), ("links", links)):
        w = (df.writeStream.outputMode("complete").foreachBatch(_overwrite_to(f"{out}/{name}"))
             .option("checkpointLocation", f"{ck}/{name}"))
        if available_now:
            w = w.trigger(availableNow=True)
        queries.append(w.start())
    return queries


def daily_link_counts_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """``graph, day, n_rows, n_links`` as of the last finished micro-batch."""
    out = out_dir.rstrip("/")
    rows = spark.read.parquet(f"{out}/rows")
    links = spark.read.parquet(f"{out}/links")
    return rows.join(links, ["graph", "day"], "left").select(
        "graph", "day", "n_rows", F.coalesce("n_links", F.lit(0)).alias("n_links"))


# -- hourly counts with a watermark --------------------------------------------------

def start_watermarked_link_counts(stream: DataFrame, out_dir: str, checkpoint_dir: str,
                                  delay: str = "6 hours", window: str = "1 hour",
                                  available_now: bool = True) -> StreamingQuery:
    """Hourly link counts per graph by creation time.

    Rows of hours that ended more than ``delay`` before the newest creation time of
    earlier batches are dropped, which bounds the state kept. Each micro-batch stores
    the counts it changed, in a folder of its own, so hours that are still open are
    counted too. Read the result with :func:`watermarked_link_counts_result`."""
    counts = (
        _named(stream)
        .withWatermark("added_at", delay)
        .groupBy("graph", F.window("added_at", window).alias("w"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("graph", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_rows")
    )
    def store(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{out_dir.rstrip('/')}/batch-{batch_id:08d}")

    w = counts.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", checkpoint_dir)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def watermarked_link_counts_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """``graph, window_start, window_end, n_rows`` as of the last finished micro-batch."""
    schema = "graph string, window_start timestamp, window_end timestamp, n_rows bigint, batch_id bigint"
    updates = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(out_dir)
    return updates.groupBy("graph", "window_start", "window_end").agg(F.max_by("n_rows", "batch_id").alias("n_rows"))


# -- edge-list line ingest -----------------------------------------------------------

def start_edge_ingest(lines: DataFrame, out_dir: str, quarantine_dir: str, checkpoint_dir: str,
                      available_now: bool = True) -> list[StreamingQuery]:
    """Parse arriving edge-list lines into an edge table, each (file,
    line number) once even when re-delivered: ``file, line_no, src, dst,
    malformed`` for kept lines. The file sink's log makes each micro-batch's
    output appear exactly once. A second query stores malformed lines as they
    came, with the reason, in the quarantine: ``file, line_no, value, reason``."""
    parsed = (
        lines.dropDuplicates(["file", "line_no"])
        .transform(classify_lines)
        .where(~F.col("skipped"))
    )
    kept = parsed.select("file", "line_no", "src", "dst", "malformed")
    rejected = parsed.where("malformed").select("file", "line_no", "value", "reason")
    queries = []
    for name, df, path in (("edges", kept, out_dir), ("quarantine", rejected, quarantine_dir)):
        w = (df.writeStream.outputMode("append").format("parquet")
             .option("path", path).option("checkpointLocation", f"{checkpoint_dir}/{name}"))
        if available_now:
            w = w.trigger(availableNow=True)
        queries.append(w.start())
    return queries


# -- live component labels -----------------------------------------------------------

def _upsert_batches(store: VersionedTable, key: str, to_edges, work_root: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        tag = f"batch-{batch_id:08d}"
        if store.applied(tag):
            return
        edges = to_edges(batch)
        if store.current_version() is None:
            empty = batch.sparkSession.createDataFrame([], f"{key} string, node bigint, component bigint")
            store.commit(empty, "empty")
        delta = contracted_update_by_key(store.read(), edges, key, work_dir=f"{work_root}/{tag}").select(
            key, "node", F.col("new_component").alias("component"))
        store.upsert(delta, [key, "node"], tag)
    return apply


def start_link_components(stream: DataFrame, store_dir: str, checkpoint_dir: str,
                          available_now: bool = True) -> StreamingQuery:
    """Keep the per-graph component mapping in ``store_dir`` up to date as
    link messages arrive. Each micro-batch is merged once (its id is recorded
    with the version it produced)."""
    store = VersionedTable(stream.sparkSession, store_dir)

    def to_edges(batch: DataFrame) -> DataFrame:
        return _named(batch).select("graph", "src", "dst")

    w = (stream.writeStream.foreachBatch(_upsert_batches(store, "graph", to_edges, f"{checkpoint_dir}/rounds"))
         .option("checkpointLocation", f"{checkpoint_dir}/stream"))
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def start_edge_file_components(lines: DataFrame, store_dir: str, checkpoint_dir: str,
                               available_now: bool = True) -> StreamingQuery:
    """Keep per-file component labels of arriving edge-list lines up to date."""
    store = VersionedTable(lines.sparkSession, store_dir)

    def to_edges(batch: DataFrame) -> DataFrame:
        return (
            classify_lines(batch.dropDuplicates(["file", "line_no"]))
            .where(~F.col("skipped"))
            .select("file", "src", "dst")
        )

    w = (lines.writeStream.foreachBatch(_upsert_batches(store, "file", to_edges, f"{checkpoint_dir}/rounds"))
         .option("checkpointLocation", f"{checkpoint_dir}/stream"))
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def current_labels(spark: SparkSession, store_dir: str) -> DataFrame:
    """The mapping kept by :func:`start_link_components` or :func:`start_edge_file_components`."""
    return VersionedTable(spark, store_dir).read()
