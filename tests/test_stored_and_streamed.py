"""Exports, stored tables and streams, on small tables with hand-written results."""

import datetime as dt
import gzip

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from linkcomp import jobs
from linkcomp.operators.components import connected_components, large_star, small_star
from linkcomp.operators.edges import link_to_min
from linkcomp.plans import incremental, named_graphs
from linkcomp.plans.whole_graph import edge_list_report
from linkcomp.streaming import link_streams as ls

LINK = "src bigint, dst bigint, graph string, added_at timestamp, received_at timestamp"


def at(hour: float) -> dt.datetime:
    return dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hour)


def rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.fixture()
def skewed(spark):
    """Settings under which a hot key of a small table counts as skewed."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5", "spark.sql.files.maxPartitionBytes": "64k"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("step, pair", [(large_star, ("id", "7")), (small_star, ("1000000", "id")), (link_to_min, ("id", "7"))])
def test_a_hub_is_split_over_tasks(spark, skewed, scratch, step, pair):
    star = spark.range(10, 200_010).select(*[F.expr(e).cast("bigint").alias(c) for e, c in zip(pair, ("src", "dst"))])
    star.repartition(16).write.parquet(f"{scratch}/star")
    out = step(spark.read.parquet(f"{scratch}/star"))
    assert out.count() > 0
    out.collect()
    assert "skew=true" in out._jdf.queryExecution().executedPlan().toString()


def test_a_hub_is_split_as_it_is_removed(spark, skewed, scratch):
    star = spark.range(10, 200_010).selectExpr("7L src", "id dst", "'web' graph").unionByName(
        spark.range(300_000, 300_500).selectExpr("id src", "id + 1 dst", "'web' graph"))
    star.repartition(16).write.parquet(f"{scratch}/links")
    spark.createDataFrame([("web", 7, 200_000)], "graph string, node bigint, degree bigint").write.parquet(f"{scratch}/degrees")
    out = named_graphs.links_without_hubs(spark.read.parquet(f"{scratch}/links"), spark.read.parquet(f"{scratch}/degrees"), 100)
    assert len(out.collect()) == 500
    assert "skew=true" in out._jdf.queryExecution().executedPlan().toString()


def test_a_large_component_is_split_as_it_is_relabelled(spark, skewed, scratch):
    spark.range(50, 200_050).selectExpr("'web' graph", "id node", "50L component").repartition(16).write.parquet(f"{scratch}/labels")
    before, links = spark.read.parquet(f"{scratch}/labels"), spark.createDataFrame([(60, 1, "web", at(1), at(1))], LINK)
    out = incremental.contracted_update(before, links)
    assert len(out.collect()) == 200_001
    assert "skew=true" in out._jdf.queryExecution().executedPlan().toString()


def test_a_reused_folder_with_other_edges_gives_their_labels(spark, scratch):
    edges = lambda *pairs: spark.createDataFrame(pairs, "src bigint, dst bigint")
    for pairs, labels in (([(1, 2), (2, 3)], [(1, 1), (2, 1), (3, 1)]), ([(5, 6)], [(5, 5), (6, 5)]), ([(5, 6)], [(5, 5), (6, 5)])):
        assert rows(connected_components(edges(*pairs), work_dir=f"{scratch}/run")) == labels


def test_export_does_not_replace_files_unasked(spark, scratch):
    spark.createDataFrame([(3, 2, "web", at(1), at(1))], LINK).write.parquet(f"{scratch}/links.parquet")
    write = lambda **options: rows(jobs.write_components_csv(spark, scratch, f"{scratch}/csv", **options))
    assert write() == [(2, 2), (3, 2)]
    with pytest.raises(AnalysisException):
        write()
    assert write(overwrite=True) == [(2, 2), (3, 2)]


def test_malformed_lines_go_to_their_own_table(spark, scratch):
    lines = [("f", 1, "1 2"), ("f", 2, "# no"), ("f", 3, "x 2"), ("f", 4, "5"), ("f", 4, "5"), ("f", 5, "5 1.0")]
    spark.createDataFrame(lines, "file string, line_no bigint, value string").write.parquet(f"{scratch}/edge_lines.parquet")
    bad = [("f", 3, "x 2", "bad_first"), ("f", 4, "5", "one_token"), ("f", 5, "5 1.0", "bad_second")]
    assert rows(jobs.malformed_line_quarantine(spark, scratch, f"{scratch}/out")) == bad
    assert rows(spark.read.parquet(f"{scratch}/out/edges")) == [("f", 1, 1, 2)]
    stream = lambda: spark.readStream.schema("file string, line_no bigint, value string").parquet(f"{scratch}/edge_lines.parquet")
    for _ in range(2):  # a restart adds nothing
        for query in ls.start_edge_ingest(stream(), f"{scratch}/s", f"{scratch}/sq", f"{scratch}/ck"):
            query.awaitTermination()
    assert rows(spark.read.parquet(f"{scratch}/sq")) == bad and spark.read.parquet(f"{scratch}/s").count() == 4


def landed(spark, folder, batches):
    for k, batch in enumerate(batches):
        spark.createDataFrame(batch, LINK).coalesce(1).write.parquet(f"{folder}/{k}")
    return spark.readStream.schema(LINK).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(folder)


def test_watermark_drops_late_rows_and_counts_open_hours(spark, scratch):
    link = lambda hour: (1, 2, " Web", at(hour), at(hour))
    stream = landed(spark, f"{scratch}/land", [[link(0.5), link(20.5)], [link(20.7)], [link(0.6), link(15.5), link(21.5)]])
    ls.start_watermarked_link_counts(stream, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    got = {r.window_start.hour: r.n_rows for r in ls.watermarked_link_counts_result(spark, f"{scratch}/out").collect()}
    assert got == {0: 1, 15: 1, 20: 2, 21: 1}


def test_days_are_utc_in_any_session(spark, scratch):
    stream = landed(spark, f"{scratch}/land", [[(1, 2, "web", at(1), at(1)), (2, 1, "web", at(23), at(23))]])
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for query in ls.start_daily_link_counts(stream, f"{scratch}/out", f"{scratch}/ck"):
            query.awaitTermination()
        assert rows(ls.daily_link_counts_result(spark, f"{scratch}/out")) == [("web", dt.date(2026, 3, 1), 2, 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_live_labels_go_on_after_a_stop(spark, scratch):
    link = lambda a, b: (a, b, "Web ", at(1), at(1))
    runs = [([[link(5, 6), link(8, 9)], [link(9, 6), link(None, 4)]], {4: 4, 5: 5, 6: 5, 8: 5, 9: 5}),
            ([[link(9, 1)]], {1: 1, 4: 4, 5: 1, 6: 1, 8: 1, 9: 1})]
    for k, (batches, labels) in enumerate(runs):
        landed(spark, f"{scratch}/land/{k}", batches)
        for _ in range(2):  # the second run finds nothing new
            stream = landed(spark, f"{scratch}/land", [])
            ls.start_link_components(stream, f"{scratch}/store", f"{scratch}/ck").awaitTermination()
            assert rows(ls.current_labels(spark, f"{scratch}/store")) == [("web", *x) for x in labels.items()]


def test_component_estimates_are_close(spark, data_root):
    links = spark.read.parquet(f"{data_root}/sf0.01/links.parquet")
    exact = {r.graph: r.n for r in named_graphs.link_components(links).where("node = component").groupBy("graph").agg(F.count("*").alias("n")).collect()}
    for r in named_graphs.approx_component_count(links).collect():
        assert r.at_least <= exact[r.graph] <= r.at_most
        assert abs(r.n_components_estimate - exact[r.graph]) <= 0.1 * exact[r.graph], (r, exact)


def test_report_of_edge_list_files(spark, scratch):
    """A chain and a star; a ring and a chain; a ladder, a triangle and a chain."""
    chain = lambda a, n: [(k, k + 1) for k in range(a, a + n)]
    graphs = [(chain(1, 30) + [(100, k) for k in range(101, 120)], 2), (chain(1, 30) + [(31, 1)] + chain(50, 9), 2),
              (chain(1, 9) + chain(21, 9) + [(k, k + 20) for k in range(1, 11)] + [(50, 51), (51, 52), (52, 50)] + chain(60, 5), 3)]
    for k, (edges, n) in enumerate(graphs):
        text = "# an edge list\n" + "".join(f"{a}\t{b}\n" for a, b in edges)
        for path, opened in ((f"{scratch}/g{k}.txt", open), (f"{scratch}/g{k}.txt.gz", gzip.open)):
            with opened(path, "wt") as file:
                file.write(text)
            assert rows(edge_list_report(spark, path)) == [(len(edges), len({x for e in edges for x in e}), n)]
