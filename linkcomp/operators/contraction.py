"""Connected components by contraction: each round joins what it can and keeps only the rest.

A round starts as a sum does, by combining in each task what is there already: some rows at
a time, linked nodes get one of them as a label. So a node leaves a task once for these rows,
however many links it has. Then all labels of a node meet in one task. They belong to one
component; the node keeps one label and is done, and only links between different labels
go into the next round. Which node becomes a label depends on a hash of its id, so
chains of rising ids shrink like any others. What one task can hold is finished by one task.
Only in the first round the smallest id becomes the label. The smallest id of a component is then
one of its labels, and all nodes need not be read again to find it.

The rows that still move thus get fewer from round to round, where propagating labels would
move all nodes again each time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROWS_AT_ONCE = 1_000_000
# The more links meet in a task, the fewer are left for later rounds. These take a task some 350 MB.
LINKS_AT_ONCE = 2_000_000


def _codes(values: pa.Array) -> tuple[np.ndarray, int]:
    """Equal values as equal numbers from 0 on, and how many there are."""
    coded = values.dictionary_encode(null_encoding="encode")
    return coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), len(coded.dictionary)


def _joined(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For ``n`` numbered nodes with links from ``a`` to ``b``, one number for each connected part."""
    root = np.arange(n)
    while True:
        apart = a != b
        a, b = a[apart], b[apart]
        if not len(a):
            return root
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        above = root[root]
        while not np.array_equal(above, root):
            root, above = above, above[above]
        a, b = root[a], root[b]


def _order(ids: np.ndarray) -> np.ndarray:
    """A different number for every id, in no order that ids are likely to have."""
    x = ids.view(np.uint64)
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        x = (x ^ (x >> np.uint64(31))) * np.uint64(factor)
    return x ^ (x >> np.uint64(30))


def numbered(rows: pa.Table, keys: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Numbers from 0 on for the nodes of ``rows`` (``keys..., src, dst``).

    Returns the number of each row's ``src`` and ``dst``, and by this number a row with
    the node's keys, and its id."""
    group = np.zeros(len(rows), np.int64)
    for key in keys:
        codes, n = _codes(rows[key].combine_chunks())
        group = _codes(pa.array(group * n + codes))[0] if group.any() else codes
    row_of = np.zeros(group.max() + 1, np.int64)
    row_of[group] = np.arange(len(rows))
    ids, ends = np.unique(np.concatenate([rows["src"].to_numpy(), rows["dst"].to_numpy()]), return_inverse=True)
    if len(row_of) == 1:
        return ends[:len(rows)], ends[len(rows):], np.full(len(ids), row_of[0]), ids
    nodes, number = np.unique(np.concatenate([group, group]) * len(ids) + ends, return_inverse=True)
    of_group, of_id = np.divmod(nodes, len(ids))
    return number[:len(rows)], number[len(rows):], row_of[of_group], ids[of_id]


def _labelled(rows: pa.Table, keys: Sequence[str], smallest: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """:func:`numbered`, and by the same number the label of the connected part that a node is in: its
    ``smallest`` id, or the first by :func:`_order`."""
    src, dst, at, ids = numbered(rows, keys)
    part, order = _joined(src, dst, len(ids)), ids.view(np.uint64) ^ np.uint64(1 << 63) if smallest else _order(ids)
    first = np.full(len(ids), np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(first, part, order)
    chosen = order == first[part]
    label = np.empty(len(ids), np.int64)
    label[part[chosen]] = ids[chosen]
    return src, dst, at, ids, label[part]


def in_parts(batches: Iterator[pa.RecordBatch], together: str | None = None, rows: int | None = None) -> Iterator[pa.Table]:
    """``batches`` put together to tables of about ``rows`` rows, ROWS_AT_ONCE if not given. Rows that are
    sorted by the column ``together`` are not parted from others of the same value."""
    rows = rows or ROWS_AT_ONCE
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += len(batch)
        if n < rows:
            continue
        table, cut = pa.Table.from_batches(held), n
        if together:
            values = table[together].to_numpy()
            cut = int(np.searchsorted(values, values[-1]))
        if cut:
            yield table.slice(0, cut)
            held, n = table.slice(cut).to_batches(), n - cut
    if n:
        yield pa.Table.from_batches(held)


def rows_of(table: pa.Table, keys: Sequence[str], at: np.ndarray, **columns: np.ndarray | pa.Array) -> list[pa.RecordBatch]:
    """Batches of new ``columns``, with the ``keys`` of the rows ``at`` of ``table``."""
    named = {key: table[key].take(pa.array(at)) for key in keys} | {name: pa.array(c) for name, c in columns.items()}
    return pa.table(named).to_batches(max_chunksize=65_536)


def _combine(keys: Sequence[str], smallest: bool) -> Callable:
    """Links to ``keys..., src, dst``: each node with its label, once for some rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in in_parts(batches, rows=LINKS_AT_ONCE):
            _, _, at, ids, label = _labelled(table, keys, smallest)
            yield from rows_of(table, keys, at, src=ids, dst=label)
    return run


def _settle(keys: Sequence[str], smallest: bool) -> Callable:
    """All labels of each node to ``keys..., src, dst, done``: the one label that a node keeps,
    and, not done, the links between labels."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in in_parts(batches, "src", LINKS_AT_ONCE):
            src, dst, at, ids, label = _labelled(table, keys, smallest)
            for ends, done in ((src, True), (dst, False)):
                there = np.zeros(len(ids), bool)
                there[ends] = True
                if not done:
                    there &= ids != label
                yield from rows_of(table, keys, at[there], src=ids[there], dst=label[there], done=np.full(there.sum(), done))
    return run


def combined(links: DataFrame, keys: Sequence[str], smallest: bool = False) -> DataFrame:
    """``keys..., src, dst``: nodes of ``links`` (the same columns, no NULL ids) with a node they are joined to."""
    return links.mapInArrow(_combine(keys, smallest), links.schema)


def contracted(links: DataFrame, keys: Sequence[str], smallest: bool = False) -> DataFrame:
    """One round over ``links`` (``keys..., src, dst``): ``done`` rows give each node its label,
    the others are the links left between labels. With ``smallest``, no label is greater than its node."""
    schema = T.StructType([*links.schema.fields, T.StructField("done", T.BooleanType())])
    return combined(links, keys, smallest).repartition(*keys, "src").sortWithinPartitions("src").mapInArrow(_settle(keys, smallest), schema)


def smallest_ids(labels: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys..., dst, component``: each label (``src`` of ``labels``) with the smallest one that has the same last label (``dst``)."""
    keys = list(keys)
    smallest = labels.groupBy(*keys, "dst").agg(F.min("src").alias("component"))
    return labels.join(smallest, [*keys, "dst"]).select(*keys, F.col("src").alias("dst"), "component")
