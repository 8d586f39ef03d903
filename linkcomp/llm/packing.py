"""Best-fit packing of documents into sequences of one length, with conflicts.

Longer documents come first. Each goes to the open bin with the least room that
still holds it and has no conflict: bins are ordered by the room left, and the
search moves from the tightest one to its successors. A bin keeps bitmaps of the
sources and of the groups of duplicates in it. Two documents of one group of
duplicates never share a bin, nor do more documents of a source than its share
of all documents calls for.

Documents are dealt evenly to tasks in parts of bounded size, each packed for
itself. With thousands of documents a part, what is lost at the parts' ends
is negligible.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Documents packed together; about this many make a task's part.
PART_ROWS = 20_000


class Bins:
    """Open bins ordered by the room left, with a bitmap of what each holds."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.by_room: list[tuple[int, int]] = []  # (room, bin)
        self.held: list[int] = []

    def put(self, room: int | None, bin_: int | None, length: int, bits: int) -> tuple[int, int]:
        """Put a document into a bin, a new one if None; the bin and the offset in it."""
        if bin_ is None:
            room, bin_ = self.capacity, len(self.held)
            self.held.append(0)
        else:
            del self.by_room[bisect_left(self.by_room, (room, bin_))]
        self.held[bin_] |= bits
        if room > length:
            insort(self.by_room, (room - length, bin_))
        return bin_, self.capacity - room

    def tightest(self, length: int, bits: int) -> tuple[int, int] | tuple[None, None]:
        """The compatible bin with the least room for ``length``."""
        for k in range(bisect_left(self.by_room, (length, -1)), len(self.by_room)):
            if not self.held[self.by_room[k][1]] & bits:
                return self.by_room[k]
        return None, None


def pack(lengths: Sequence[int], sources: Sequence, clusters: Sequence, capacity: int) -> list[tuple[int, int]]:
    """``(bin, offset)`` for each document of at most ``capacity``."""
    per_bin = capacity * len(lengths) / max(1, sum(lengths))
    share, copies = Counter(sources), Counter(clusters)
    # No more lanes than documents, however short these are.
    lanes = {s: min(n, max(1, math.ceil(2 * per_bin * n / len(lengths)))) for s, n in share.items()}
    starts, used = {}, 0
    for s, n in lanes.items():
        starts[s], used = used, used + n
    cluster_bit = {c: 1 << (used + k) for k, c in enumerate(c for c, n in copies.items() if n > 1 and c is not None)}

    bins, placed, turn = Bins(capacity), [(0, 0)] * len(lengths), Counter()
    order = sorted(range(len(lengths)), key=lambda k: (-lengths[k], clusters[k] is not None, clusters[k] or 0))
    run, free = None, []
    for k in order:
        length, source, cluster = lengths[k], sources[k], cluster_bit.get(clusters[k], 0)
        lane = 1 << (starts[source] + turn[source] % lanes[source])
        turn[source] += 1
        if cluster and (length, cluster) != run:
            # Copies of one length follow each other. Bins they can't share are
            # passed over once for all of them, not once for each.
            run = (length, cluster)
            at = bisect_left(bins.by_room, (length, -1))
            free = [b for b in bins.by_room[at:] if not bins.held[b[1]] & cluster]
        if cluster:
            at = next((i for i, b in enumerate(free) if not bins.held[b[1]] & lane), None)
            room, bin_ = (None, None) if at is None else free.pop(at)
        else:
            room, bin_ = bins.tightest(length, lane)
        placed[k] = bins.put(room, bin_, length, lane | cluster)
    return placed


def packed(docs: DataFrame, capacity: int, *, keep: Sequence[str] = ("doc_id",), text: str = "text",
           source: str = "source", length: Column | None = None, cluster: Column | None = None,
           part_rows: int = PART_ROWS) -> DataFrame:
    """``keep..., piece, start, length, bin, offset``: where each document stands.

    ``length`` defaults to the characters of ``text`` and ``cluster``, the group
    of duplicates, to texts that are equal. A document longer than ``capacity``
    is cut: full pieces fill a bin each, and the rest is packed like a
    document. ``start`` counts within the document, ``offset`` within the bin. NULL and
    empty texts have length 0 and take no room. They are no duplicates of each other,
    so one bin may hold many.
    Documents without a source are one source. Repeated rows are each placed.
    """
    length = F.char_length(text) if length is None else length
    cluster = F.when(F.char_length(text) > 0, F.xxhash64(F.col(text))) if cluster is None else cluster
    rows = docs.select(*keep, F.col(source).cast("string").alias("_source"), cluster.cast("bigint").alias("_cluster"),
                       F.coalesce(length, F.lit(0)).cast("bigint").alias("_length"))
    kept = rows.schema.fields[:-3]
    schema = T.StructType([*kept, *T.StructType.fromDDL(
        "piece int, start bigint, length bigint, bin bigint, offset bigint").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
        if not table or not table.num_rows:
            return
        sources, clusters, lengths = (c.to_pylist() for c in table.columns[-3:])
        rests = [n % capacity if n > capacity else n for n in lengths]
        places = pack(rests, sources, clusters, capacity)
        # Full pieces get bins behind those that were packed.
        fresh, out = max(b for b, _ in places) + 1, []
        for k, (n, rest, (bin_, offset)) in enumerate(zip(lengths, rests, places)):
            full = (n - rest) // capacity
            for piece in range(full):
                out.append((k, piece, piece * capacity, capacity, fresh, 0))
                fresh += 1
            if rest or not full:
                out.append((k, full, full * capacity, rest, bin_, offset))
        at, *columns = zip(*out)
        part = TaskContext.get().partitionId() << 32
        columns[3] = [part + b for b in columns[3]]
        types = to_arrow_schema(schema).types[len(kept):]
        arrays = [table.column(i).take(pa.array(at)) for i in range(len(kept))] + \
                 [pa.array(c, t) for c, t in zip(columns, types)]
        yield from pa.Table.from_arrays(arrays, names=schema.names).to_batches(max_chunksize=10_000)

    return rows.repartition(max(1, math.ceil(docs.count() / part_rows))).mapInArrow(run, schema)
