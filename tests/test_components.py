import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linkcomp.operators.components import (
    ComponentsDidNotConverge,
    ComponentsRun,
    bounded_components,
    component_count,
    connected_components,
    convergence_trace,
)
from tests.union_find import components as union_find

EDGES = "src bigint, dst bigint"


def mapping(df):
    return {r.node: r.component for r in df.collect()}


def test_two_components_with_labels(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (10, 11)], "key int, val int")
    out = connected_components(edges, src="key", dst="val", max_iters=20)
    assert dict(out.dtypes) == {"node": "bigint", "component": "bigint"}
    assert mapping(out) == {1: 1, 2: 1, 3: 1, 10: 10, 11: 10}


def test_empty_graph_keeps_schema(spark):
    out = connected_components(spark.createDataFrame([], EDGES))
    assert out.count() == 0
    assert out.columns == ["node", "component"]


@pytest.mark.parametrize("rows,expected", [
    ([(1, 2), (2, 1), (1, 2)], {1: 1, 2: 1}),
    ([(0, -3), (0, 4)], {0: -3, -3: -3, 4: -3}),
    ([(5, 5)], {5: 5}),
    ([(7, None), (9, None)], {7: 7, 9: 9}),
    ([(4294967297, 2)], {2: 2, 4294967297: 2}),
    ([(None, None)], {}),
])
def test_edge_cases(spark, rows, expected):
    out = connected_components(spark.createDataFrame(rows, EDGES))
    assert mapping(out) == expected


def test_labels_of_some_nodes(spark):
    edges = spark.createDataFrame([("a", 1, 2), ("a", 2, 3), ("b", 3, 9), ("b", 5, None)], f"g string, {EDGES}")
    only = spark.createDataFrame([("a", 3), ("b", 9), ("b", 5), ("b", 1)], "g string, node bigint")
    out = connected_components(edges, keys=["g"], only=only)
    assert sorted(map(tuple, out.collect())) == [("a", 3, 1), ("b", 5, 5), ("b", 9, 3)]


def test_keep_isolated_false_drops_singletons(spark):
    rows = [(5, 5), (7, None), (1, 2)]
    out = connected_components(spark.createDataFrame(rows, EDGES), keep_isolated=False)
    assert mapping(out) == {1: 1, 2: 1}


def test_round_cap_raises(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 200)], EDGES)
    with pytest.raises(ComponentsDidNotConverge):
        connected_components(edges, max_iters=1)


def test_budget_below_one_is_an_error(spark):
    with pytest.raises(ValueError):
        bounded_components(spark.createDataFrame([(1, 2)], EDGES), 0)


def test_bounded_labels_obey_laws(spark):
    rng = random.Random(7)
    ids = list(range(1, 400))
    rng.shuffle(ids)
    path = list(zip(ids, ids[1:]))
    edges = spark.createDataFrame(path, EDGES)
    partial = mapping(bounded_components(edges, 2))
    truth = union_find(ids, path)
    assert set(partial) == set(ids)
    for node, label in partial.items():
        assert label <= node
        assert truth[label] == truth[node]
    assert partial[min(ids)] == min(ids)


def test_convergence_trace_shape(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 4), (10, 11)], EDGES)
    rows = convergence_trace(edges).orderBy("iteration").collect()
    assert [r.iteration for r in rows] == list(range(1, len(rows) + 1))
    assert all(not r.converged for r in rows[:-1])
    assert rows[-1].converged and rows[-1].new_pairs == 0
    assert all(r.new_pairs >= 0 for r in rows)


def test_stand_in_datasets_component_counts(spark):
    # Chain + star, ring + chain, ladder + triangle + chain, packed in disjoint id ranges.
    chain_star = [(i, i + 1) for i in range(1, 1000)] + [(2500, j) for j in range(2001, 3001) if j != 2500]
    ring_chain = [(i, i % 1000 + 1) for i in range(1, 1001)] + [(i, i + 1) for i in range(2001, 3000)]
    ladder = ([(i, i + 1) for i in range(1, 500)] + [(i, i + 1) for i in range(501, 1000)]
              + [(i, i + 500) for i in range(1, 501)] + [(2001, 2002), (2002, 2003), (2003, 2001)]
              + [(i, i + 1) for i in range(3001, 4000)])
    rows = ([("chain_star", a, b) for a, b in chain_star] + [("ring_chain", a, b) for a, b in ring_chain]
            + [("ladder", a, b) for a, b in ladder])
    edges = spark.createDataFrame(rows, "graph string, src bigint, dst bigint")
    out = connected_components(edges, keys=["graph"])
    counts = {r.graph: r.n_components for r in component_count(out, ["graph"]).collect()}
    assert counts == {"chain_star": 2, "ring_chain": 2, "ladder": 3}
    labels = {r.graph: sorted(r.labels) for r in out.groupBy("graph").agg(
        F.collect_set("component").alias("labels")).collect()}
    assert labels == {"chain_star": [1, 2001], "ring_chain": [1, 2001], "ladder": [1, 2001, 3001]}


@settings(max_examples=3, deadline=None)
@given(st.lists(st.lists(st.tuples(st.integers(-6, 6), st.integers(-6, 6)), max_size=12), min_size=1, max_size=40))
def test_random_graphs_match_union_find(spark, graphs):
    # Many small random graphs, each under its own key, checked in one run.
    rows = [(g, a, b) for g, edges in enumerate(graphs) for a, b in edges]
    df = spark.createDataFrame(rows, "g int, src bigint, dst bigint")
    got = {(r.g, r.node): r.component for r in connected_components(df, keys=["g"]).collect()}
    want = {}
    for g, edges in enumerate(graphs):
        nodes = {x for e in edges for x in e}
        want.update({(g, n): c for n, c in union_find(nodes, edges).items()})
    assert got == want


def test_long_path_and_large_star(spark):
    n = 20000
    rng = random.Random(3)
    ids = list(range(n))
    rng.shuffle(ids)
    path = spark.range(n - 1).select(F.col("id").alias("i"))
    lookup = spark.createDataFrame(list(enumerate(ids)), "i bigint, v bigint")
    edges = (path.join(lookup, "i").select(F.col("v").alias("src"), "i")
             .join(lookup.select((F.col("i") - 1).alias("i"), F.col("v").alias("dst")), "i")
             .select("src", "dst"))
    star = spark.range(1, 5000).select(F.lit(10**9).alias("src"), (F.col("id") + 10**9).alias("dst"))
    out = connected_components(edges.unionByName(star))
    labels = {r.component: r.n for r in out.groupBy("component").agg(F.count("*").alias("n")).collect()}
    assert labels == {0: n, 10**9: 5000}


def test_resume_after_stop(spark, scratch):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 300)] + [(1000, 1001)], EDGES)
    first = ComponentsRun(edges, work_dir=f"{scratch}/cc").run(2)
    assert not first.converged
    resumed = ComponentsRun(edges, work_dir=f"{scratch}/cc").run(50)
    assert resumed.records[0].iteration == 0
    assert [r.iteration for r in resumed.records] == list(range(resumed.last_iteration + 1))
    assert mapping(resumed.labels()) == mapping(connected_components(edges))
