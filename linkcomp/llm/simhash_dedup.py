"""Near-duplicate groups by SimHash fingerprints and BK-trees.

Two fingerprints are linked if they differ in few bits. Fingerprints are first
made distinct, so any number of copies costs one entry. Distinct ones are dealt
to shards by bits they must share with every partner: of four blocks of a
fingerprint, two differing bits leave at least two blocks untouched, so partners
meet in the shard of those two blocks. Only shards with company go on. Each
shard is searched with a BK-tree, whose children are keyed by their distance to
the parent, following only edges within the radius. A crowded shard is dealt
once more by bytes of its remaining bits, which leaves at most 2**16 entries a
tree. A shard reports a spanning forest, never all its pairs, and components
across shards are found by the graph engine.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkcomp.llm.texts import map_texts
from linkcomp.operators.components import connected_components
from linkcomp.workspace import fresh_work_dir

#: Entries from which a shard is dealt once more.
CROWDED = 1000
SEED = 42

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_AT = np.arange(8, dtype=np.int64) * 256


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit integer.

    A-Z are lower-cased and words end at ASCII white space. A bit is set if it is
    set in over half of the shingles' XXH64 hashes. A text of fewer words is one
    shingle; a text without words has fingerprint zero."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) > shingle:
        runs = map(b" ".join, zip(*(words[k:] for k in range(shingle))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(SEED)), np.uint64, len(words) - shingle + 1)
    else:
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words), SEED)], np.uint64)
    seen = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE_AT).ravel(), minlength=2048)
    counts = np.einsum("kv,vb->kb", seen.reshape(8, 256), _BITS).ravel()
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


class BKTree:
    """Distinct fingerprints, each child keyed by its distance to the parent."""

    def __init__(self, radius: int):
        self.radius = radius
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def find(self, value: int) -> list[int]:
        """Positions of the entries within the radius of ``value``."""
        found, ahead = [], [0] if self.values else []
        while ahead:
            k = ahead.pop()
            distance = ((self.values[k] ^ value) & 0xFFFFFFFFFFFFFFFF).bit_count()
            if distance <= self.radius:
                found.append(k)
            ahead += [c for d, c in self.children[k].items() if abs(d - distance) <= self.radius]
        return found

    def add(self, value: int) -> int:
        k, new = 0, len(self.values)
        while self.values:
            distance = ((self.values[k] ^ value) & 0xFFFFFFFFFFFFFFFF).bit_count()
            child = self.children[k].setdefault(distance, new)
            if child == new:
                break
            k = child
        self.values.append(value)
        self.children.append({})
        return new


def spanning_links(values: Sequence[int], radius: int) -> list[tuple[int, int]]:
    """A forest of links joining all of ``values`` that are linked, directly or not."""
    tree, parent, links = BKTree(radius), [], []

    def root(k: int) -> int:
        while parent[k] != k:
            parent[k] = parent[parent[k]]
            k = parent[k]
        return k

    for value in values:
        near = tree.find(value)
        own = tree.add(value)
        parent.append(own)
        for k in near:
            if (a := root(k)) != (b := root(own)):
                parent[a] = b
                links.append((tree.values[k], value))
    return links


def _block_pairs(fp: Column, places: Sequence[int], width: int) -> Column:
    """One key for each pair of the blocks at bit ``places``: which pair, and its bits."""
    block = [F.shiftrightunsigned(fp, p).bitwiseAND(F.lit((1 << width) - 1)) for p in places]
    return F.array(*[F.struct(F.lit(n).cast("tinyint").alias("pair"),
                              F.shiftleft(block[a], width).bitwiseOR(block[b]).alias("bits"))
                     for n, (a, b) in enumerate(combinations(range(4), 2))])


def _finer_pairs(fp: Column, pair: Column) -> Column:
    """Keys for the four free bytes of an entry whose shard fixes two 16-bit blocks."""
    free = [[b for b in range(4) if b not in ab] for ab in combinations(range(4), 2)]
    keys = [_block_pairs(fp, [16 * b + p for b in rest for p in (0, 8)], 8) for rest in free]
    return F.element_at(F.array(*keys), pair + 1)


def near_links(fingerprints: DataFrame, work_dir: str, radius: int = 2, crowded: int = CROWDED) -> DataFrame:
    """``src, dst``: links that join every two of the distinct ``fingerprint``
    values within ``radius`` (two at most) bits, directly or through others."""
    if not 0 <= radius <= 2:
        raise ValueError("shards share two of four blocks, which holds for a radius of up to 2")
    spark = fingerprints.sparkSession
    dealt = fingerprints.select("fingerprint", F.explode(_block_pairs(F.col("fingerprint"), (0, 16, 32, 48), 16)).alias("shard"))
    sizes = dealt.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    sizes.write.parquet(f"{work_dir}/shards")
    once_more = F.when(F.col("n") > crowded, _finer_pairs(F.col("fingerprint"), F.col("shard.pair")))
    rows = (
        dealt.join(spark.read.parquet(f"{work_dir}/shards"), "shard")
        .select("fingerprint", "shard", F.explode_outer(once_more).alias("part"))
        .select("fingerprint", F.xxhash64("shard", "part").alias("tree"))
        .repartition("tree").sortWithinPartitions("tree", "fingerprint")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(values: np.ndarray) -> pa.RecordBatch:
            links = spanning_links(values.tolist(), radius)
            return pa.RecordBatch.from_pydict({"src": pa.array([a for a, _ in links], pa.int64()),
                                               "dst": pa.array([b for _, b in links], pa.int64())})

        held_tree, held = None, np.empty(0, np.int64)  # a tree may go on in the next batch
        for batch in batches:
            values, trees = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            cuts = np.flatnonzero(np.diff(trees)) + 1
            for tree, part in zip(trees[np.r_[0, cuts]].tolist() if len(trees) else [], np.split(values, cuts)):
                if tree == held_tree:
                    held = np.concatenate([held, part])
                    continue
                if len(held) > 1:
                    yield linked(held)
                held_tree, held = tree, part
        if len(held) > 1:
            yield linked(held)

    return rows.mapInArrow(search, "src bigint, dst bigint")


def _with_fingerprints(docs: DataFrame, keep: Sequence[str], text: str, shingle: int, path: str) -> DataFrame:
    """``keep..., fingerprint`` of every row, stored at ``path``."""
    def start():
        return lambda texts: [[fingerprint(t, shingle) for t in texts]]

    map_texts(docs, keep, text, "fingerprint bigint", start).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _classes(prints: DataFrame, first: Column, radius: int, work_dir: str) -> DataFrame:
    """``fingerprint, first``: for each distinct fingerprint the smallest value of
    ``first`` among all rows that its links reach, its own included."""
    spark = prints.sparkSession
    prints.groupBy("fingerprint").agg(F.min(first).alias("first")).write.parquet(f"{work_dir}/distinct")
    distinct = spark.read.parquet(f"{work_dir}/distinct")
    near_links(distinct, work_dir, radius).write.parquet(f"{work_dir}/links")
    groups = connected_components(spark.read.parquet(f"{work_dir}/links"), work_dir=f"{work_dir}/components")
    members = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    smallest = members.groupBy("component").agg(F.min("first").alias("first"))
    members.select("fingerprint", "component").join(smallest, "component").select(
        "fingerprint", "first").write.parquet(f"{work_dir}/classes")
    return spark.read.parquet(f"{work_dir}/classes")


def near_duplicates(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", shingle: int = 3,
                    radius: int = 2, work_dir: str | None = None) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id of the documents reachable over links
    between fingerprints that differ in at most ``radius`` bits, the document
    itself included. NULL and empty texts have fingerprint zero, which links like
    any other. Rows without an id take part and get the component of their text,
    which is NULL if no document in it has an id. Repeated rows each give a row.
    """
    work_dir = fresh_work_dir(docs.sparkSession, "simhash", work_dir)
    keyed = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    prints = _with_fingerprints(keyed, ["doc_id"], "text", shingle, f"{work_dir}/fingerprints")
    classes = _classes(prints, F.col("doc_id"), radius, work_dir)
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", F.col("first").alias("component_id"))


def without_near_duplicates(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", shingle: int = 3,
                            radius: int = 2, work_dir: str | None = None) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates, with its columns.

    Groups are those of :func:`near_duplicates`. The row with the smallest id
    stays; rows without an id come last, and of rows with the same id any one stays.
    """
    work_dir = fresh_work_dir(docs.sparkSession, "simhash", work_dir)
    rows = docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("row_no"),
                       F.col(doc_id).alias("id"), F.col(text).alias("text"))
    # Row numbers hold because they are stored with the rows.
    stored = _with_fingerprints(rows, ["row", "row_no", "id"], "text", shingle, f"{work_dir}/fingerprints")
    order = F.struct(F.col("id").isNull().alias("unnamed"), "id", "row_no")
    chosen = _classes(stored, order, radius, work_dir).select("first.row_no").distinct()
    return stored.join(chosen, "row_no", "left_semi").select("row.*")


def first_of_copies(docs: DataFrame, work_dir: str, *, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``doc, leader`` for the documents that :func:`without_near_duplicates` drops: the
    document and the one of its group that stays.

    ``docs`` has ``doc``, a struct that names a document and begins with its id, ``id``
    and ``text``. Rows with the same ``doc`` are one document."""
    prints = _with_fingerprints(docs, ["doc", "id"], "text", shingle, f"{work_dir}/fingerprints")
    classes = _classes(prints, F.struct(F.col("id").isNull().alias("unnamed"), "doc"), radius, work_dir)
    prints.join(classes, "fingerprint").select("doc", F.col("first.doc").alias("leader")) \
        .where(F.col("doc") != F.col("leader")).distinct().write.parquet(f"{work_dir}/leaders")
    return docs.sparkSession.read.parquet(f"{work_dir}/leaders")
