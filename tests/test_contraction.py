import numpy as np
import pyarrow as pa

from linkcomp.operators import contraction


def test_rising_chains_shrink_in_every_round(spark):
    links = spark.range(20_000).selectExpr("'a' g", "id + 1 src", "id dst").repartition(16, "src")
    left = 20_000
    for _ in range(3):
        step = contraction.contracted(links, ["g"]).localCheckpoint()
        links = step.where("not done").drop("done").repartition(16, "src")
        before, left = left, links.count()
        assert left <= 0.8 * before


def test_rows_of_a_node_stay_together(monkeypatch):
    monkeypatch.setattr(contraction, "ROWS_AT_ONCE", 4)
    nodes = [1, 1, 2, 2, 2, 2, 2, 2, 2, 3, 4, 5, 5, 5]
    batches = [pa.record_batch({"src": nodes[k:k + 3], "dst": nodes[k:k + 3]}) for k in range(0, len(nodes), 3)]
    parts = [part["src"].to_pylist() for part in contraction.in_parts(iter(batches), "src")]
    assert sum(parts, []) == nodes and len(parts) > 2
    assert not any(set(a) & set(b) for a, b in zip(parts, parts[1:]))


def test_nodes_leave_a_task_by_rising_ids():
    """Neighbouring ids share most of their bytes, so shuffled and stored rows compress well."""
    src, dst = [50, -3, 50, 7, 2**62], [7, 90, 50, -3, 7]
    for graph in ("aaaaa", "abaab"):
        rows = pa.table({"g": list(graph), "src": src, "dst": dst})
        a, b, at, ids = contraction.numbered(rows, ["g"])
        names = [graph[k] for k in at]
        assert [(names[x], ids[x], names[y], ids[y]) for x, y in zip(a, b)] == [(g, s, g, d) for g, s, d in zip(graph, src, dst)]
        assert len(set(zip(names, ids.tolist()))) == len(ids)
        assert all((np.diff(ids[[n == g for n in names]]) > 0).all() for g in set(graph))


def test_first_labels_hold_each_smallest_id(spark):
    """Else all nodes would have to be read again to find a component's smallest id."""
    links = spark.range(5_000).selectExpr("'a' g", "id * 7919 % 5001 - 2500 src", "(id + 1) * 7919 % 5001 - 2500 dst").repartition(8)
    nodes = contraction.contracted(links, ["g"], smallest=True).where("done").localCheckpoint()
    assert nodes.count() == 5_001 and nodes.where("dst > src").count() == 0
    assert nodes.agg({"dst": "min"}).first()[0] == -2500


def test_more_links_than_a_search_takes_meet_in_a_task(monkeypatch):
    monkeypatch.setattr(contraction, "ROWS_AT_ONCE", 2)
    rows = [pa.record_batch({"src": [k + 1], "dst": [k]}) for k in range(12)]
    labels = {label for batch in contraction._combine([], True)(iter(rows)) for label in batch["dst"].to_pylist()}
    assert labels == {0}
