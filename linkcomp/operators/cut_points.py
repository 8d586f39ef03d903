"""Nodes that alone hold a component together, found by one depth-first walk of each component."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from linkcomp.operators.contraction import in_parts, numbered, rows_of


def _walk(src: np.ndarray, dst: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A depth-first walk over ``n`` numbered nodes with links from ``src`` to ``dst``.

    Returns for each node the one it was reached from (-1 at a start), its place in the order of
    the walk, the first place linked to it or to a node below it, and how many nodes it and those below it are."""
    node, other = np.concatenate([src, dst]), np.concatenate([dst, src])
    other = other[np.argsort(node, kind="stable")].tolist()
    degree = np.bincount(node, minlength=n)
    after = np.cumsum(degree)
    way, after = (after - degree).tolist(), after.tolist()
    above, place, first, size = [-1] * n, [-1] * n, [0] * n, [1] * n
    reached = 0
    for start in range(n):
        if place[start] >= 0:
            continue
        place[start] = first[start] = reached
        reached += 1
        at = start
        while at >= 0:
            if way[at] < after[at]:
                to = other[way[at]]
                way[at] += 1
                if place[to] < 0:
                    place[to] = first[to] = reached
                    reached += 1
                    above[to] = at
                    at = to
                elif place[to] < first[at]:
                    first[at] = place[to]
            else:
                up = above[at]
                if up >= 0:
                    size[up] += size[at]
                    first[up] = min(first[up], first[at])
                at = up
    return np.array(above), np.array(place), np.array(first), np.array(size)


def cuts(keys: Sequence[str]) -> Callable:
    """The links of whole components (``keys..., src, dst, place``), sorted by ``place``, to ``keys..., node, n_pieces,
    n_cut_off`` of the nodes whose loss leaves several pieces.

    What was reached from a node hangs on it alone if no link leads from there to before the node."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in in_parts(batches, "place"):
            src, dst, at, ids = numbered(table, keys)
            above, place, first, size = _walk(src, dst, len(ids))
            starts = np.flatnonzero(above < 0)
            others = size[starts[np.searchsorted(place[starts], place, "right") - 1]] - 1
            hanging = np.flatnonzero((above >= 0) & (first >= place[above]))
            n_pieces = np.bincount(above[hanging], minlength=len(ids))
            rest, largest = others.copy(), np.zeros(len(ids), np.int64)
            np.subtract.at(rest, above[hanging], size[hanging])
            np.maximum.at(largest, above[hanging], size[hanging])
            n_pieces += rest > 0
            cut = n_pieces > 1
            yield from rows_of(table, keys, at[cut], node=ids[cut], n_pieces=n_pieces[cut],
                               n_cut_off=(others - np.maximum(largest, rest))[cut])
    return run
