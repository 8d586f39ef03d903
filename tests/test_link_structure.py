"""Structure jobs over named graphs, against plain Python on the same links."""

import datetime as dt
import random
from collections import Counter, defaultdict, deque

import pytest
from linkcomp.plans import exports
from tests.union_find import components

LINKS = "src bigint, dst bigint, graph string, added_at timestamp, received_at timestamp"
START = dt.datetime(2026, 1, 20)
LONG_PATH = 20_000


@pytest.fixture(scope="module")
def rows():
    """Sparse random graphs, rings, trees, ladders, stars and one very long path, with NULLs,
    repeats, reversed repeats, self-loops and late deliveries."""
    draw = random.Random(11)
    links = []

    def add(graph, pairs):
        for a, b in pairs:
            made = START + dt.timedelta(minutes=draw.randrange(100_000))
            late = dt.timedelta(minutes=draw.choice([0, 1, 90, 5000]))
            links.append((a, b, graph, made, made + late))

    ids = lambda n: draw.sample(range(-(1 << 40), 1 << 40), n)
    add("sparse", [(draw.randrange(300), draw.randrange(300)) for _ in range(260)])
    add("Dense ", [(draw.randrange(60), draw.randrange(60)) for _ in range(400)])
    for n in (3, 4, 50):
        ring = ids(n)
        add("rings", zip(ring, ring[1:] + ring[:1]))
    rings = [x for x in links if x[2] == "rings"]
    add("rings", [(rings[0][0], rings[5][0]), (rings[5][0], 9), (9, 10), (10, rings[20][0])])
    tree = ids(120)
    add("tree", [(tree[k], tree[draw.randrange(k)]) for k in range(1, 120)])
    ladder = ids(80)
    add("ladder", [(ladder[k], ladder[k + 1]) for k in range(78)] + [(ladder[k], ladder[k + 2]) for k in range(0, 78, 2)])
    add("star", [(7, k) for k in ids(300)])
    links += [(b, a, g.upper(), made, got) for a, b, g, made, got in draw.sample(links, 200)] + draw.sample(links, 50)
    add("sparse", [(None, 900), (901, None), (None, None), (902, 902), (5, 5)])
    add(None, [(1, 2), (3, 4)])
    path = ids(LONG_PATH)
    add("path", zip(path, path[1:]))
    draw.shuffle(links)
    return links


@pytest.fixture(scope="module")
def links(spark, rows):
    return spark.createDataFrame(rows, LINKS).repartition(4).cache()


@pytest.fixture(scope="module")
def short(links):
    return links.where("graph != 'path'").cache()


def neighbours(rows):
    """Neighbours of each (graph, node), and the first time each link was made."""
    near, made = defaultdict(set), {}
    for a, b, graph, at, _ in rows:
        if graph is not None:
            graph = graph.strip().lower()
            for x in {a, b} - {None}:
                near[graph, x]
            if None not in (a, b) and a != b:
                near[graph, a].add(b)
                near[graph, b].add(a)
                key = graph, max(a, b), min(a, b)
                made[key] = min(made.get(key, at), at)
    return near, made


def hops(near):
    found = {}
    for graph, root in sorted(near):
        if (graph, root) not in found:
            found[graph, root] = root, 0
            ahead = deque([root])
            while ahead:
                at = ahead.popleft()
                for other in near[graph, at]:
                    if (graph, other) not in found:
                        found[graph, other] = root, found[graph, at][1] + 1
                        ahead.append(other)
    return found


def labels_by_day(rows):
    by_day = defaultdict(list)
    for a, b, graph, _, received in rows:
        if graph is not None:
            by_day[graph.strip().lower(), received.date()].append((a, b))
    seen, label = defaultdict(list), defaultdict(dict)
    for (graph, day), pairs in sorted(by_day.items()):
        seen[graph] += pairs
        nodes = {x for p in seen[graph] for x in p} - {None}
        before, label[graph] = label[graph], components(nodes, [p for p in seen[graph] if None not in p])
        yield (graph, day, len(nodes), len(nodes) - len(before), sum(label[graph][n] != c for n, c in before.items()))


def test_compact_ids(rows, short, scratch, spark):
    got = exports.compact_id_edge_list(short, f"{scratch}/out").collect()
    ids = {(r.graph, r.number): r.node for r in spark.read.parquet(f"{scratch}/out/ids").collect()}
    near, made = neighbours([r for r in rows if r[2] != "path"])
    want = defaultdict(list)
    for graph, node in sorted(near):
        want[graph].append(node)
    assert ids == {(g, k): n for g, nodes in want.items() for k, n in enumerate(nodes)}
    loops = {(g.strip().lower(), a, a) for a, b, g, _, _ in rows if g and a == b and a is not None}
    assert {(r.graph, ids[r.graph, r.src], ids[r.graph, r.dst]) for r in got} == set(made) | loops
    text = spark.read.text(f"{scratch}/out/edges").collect()
    assert Counter((r.graph, r.value) for r in text) == Counter((r.graph, f"{r.src} {r.dst}") for r in got)
    with pytest.raises(exports.TooManyNodes):
        exports.compact_id_edge_list(short, f"{scratch}/none", max_number=100)


def test_split_files_hold_whole_components(rows, short, scratch, spark):
    got = exports.component_split_export(short, f"{scratch}/out", n_files=5).collect()
    near, made = neighbours([r for r in rows if r[2] != "path"])
    lines = spark.read.text(f"{scratch}/out/text").collect()
    links = {(r.graph, *map(int, r.value.split())) for r in lines}
    assert links == set(made) | {(g, n, n) for (g, n), others in near.items() if not others} and len(lines) == len(links)
    in_file, largest = Counter((r.graph, r.file_no) for r in lines), defaultdict(int)
    place = {}
    for r in got:
        place[r.graph, r.component] = r.file_no
        largest[r.graph] = max(largest[r.graph], r.n_lines)
    root = {k: v[0] for k, v in hops(near).items()}
    assert all(place[r.graph, root[r.graph, int(r.value.split()[0])]] == r.file_no for r in lines)
    total = Counter(r.graph for r in lines)
    assert all(n <= total[g] / 5 + largest[g] for (g, _), n in in_file.items())
    assert Counter(root.items() and [(g, c) for (g, _), c in root.items()]) == Counter({(r.graph, r.component): r.n_nodes for r in got})
