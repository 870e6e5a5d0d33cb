"""Exact Jaccard similarity of all sets in a cell."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Columns of a block of the matrix product that counts shared elements.
COLUMNS = 8192


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements every two sets share: the incidence matrix times its transpose, some columns at a time."""
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = np.flatnonzero(count[column] > 1)
    shared = shared[np.argsort(column[shared], kind="stable")]
    row, column = row[shared], np.cumsum(count > 1)[column[shared]] - 1
    total = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [first, first + COLUMNS])
        block = np.zeros((len(sets), min(COLUMNS, int(column[-1]) + 1 - first)), np.float32)
        block[row[a:b], column[a:b] - first] = 1
        total += block @ block.T
    return total.astype(np.int64)


def smallest_reached(ids: np.ndarray, sets: list[np.ndarray], starts: np.ndarray, least_percent: int) -> pa.Table:
    """Links each item (``a``) to the smallest one (``b``) that it reaches within its cell, through sets that are similar enough.

    Cells begin at ``starts``, which ends with the number of items.
    """
    found = []
    for a, b in zip(starts[:-1], starts[1:]):
        size, shared = np.array([len(s) for s in sets[a:b]]), overlaps(sets[a:b])
        linked = (100 * shared >= least_percent * (size[:, None] + size[None, :] - shared)) & (shared > 0)
        smallest, before = ids[a:b], None
        while before is None or (smallest != before).any():
            before = smallest
            smallest = np.minimum(smallest, np.where(linked, smallest, np.iinfo(np.int64).max).min(axis=1))
        found.append(smallest)
    return pa.table([ids, np.concatenate(found)], ["a", "b"])
