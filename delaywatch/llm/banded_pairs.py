"""Links between items that share columns of a sparse incidence matrix.

A column is a band of a signature or a rare element of a set. The matrix is
multiplied with its transpose column by column, which counts the columns that
two items share. Items that share some may still be unlike. Each carries a
sketch of a bit or more of each of 64 minimum hashes, of which similar items
share most, so unlike pairs are discarded before anything larger than the
sketch is fetched.

Many items that are all alike would give a pair for each two of them. Of such
a crowd only one pair an item is returned at first; once the links among these
are known, the pairs that could still connect different components follow.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaywatch.llm.cells import map_groups, meet
from delaywatch.llm.components import connected_components
from delaywatch.llm.scratch import Scratch

#: Items of a band compared at once. Of a larger band each part of this size also gets the first few items, which tie the parts together;
#: other pairs of different parts are found among the crowds.
PART, TIES = 2048, 64

#: A band with more similar pairs than this for each item is a crowd.
PAIRS_AN_ITEM = 4

#: Rows and columns of a block of comparisons.
BLOCK = 1024

SKETCH_BITS = 64

_FACTORS = np.random.default_rng(5).integers(0, 1 << 31, SKETCH_BITS, np.uint32) * np.uint32(2) + np.uint32(1)


def sketches(elements: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A bit of each of SKETCH_BITS minimum hashes for sets of 64-bit hashes, which lie in ``elements`` from ``starts`` on."""
    out = np.zeros(len(starts), np.uint64)
    if len(starts):
        hashed = (elements >> np.uint64(32)).astype(np.uint32)
        for factor in _FACTORS:
            least = np.minimum.reduceat(hashed * factor, starts)
            out = out << np.uint64(1) | ((least * np.uint32(0x9E3779B1)) >> np.uint32(31)).astype(np.uint64)
    return out.view(np.int64)


def bits_shared(similarity: float) -> int:
    """Bits in which the sketches of two sets of this Jaccard similarity agree, but for one pair in a million."""
    apart = (1 - similarity) / 2
    return math.floor(SKETCH_BITS * (1 - apart) - 5 * math.sqrt(SKETCH_BITS * apart * (1 - apart)))


def _sketch_of(table: pa.Table) -> np.ndarray:
    """The sketches of all rows, one array for each bit that is kept of a minimum hash."""
    return np.stack([table[c].to_numpy() for c in table.column_names if c.startswith("sketch")]).view(np.uint64)


def _agreeing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many minimum hashes agree in all their bits."""
    return SKETCH_BITS - np.bitwise_count(np.bitwise_or.reduce(a ^ b)).astype(np.int16)


def _similar(sketch: np.ndarray, size: np.ndarray, least_bits: int, least_ratio: float, keep) -> tuple[np.ndarray, np.ndarray]:
    """Positions a < b of the pairs whose sketches agree in ``least_bits`` hashes and whose sizes are near enough."""
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for i in range(0, len(size), BLOCK):
        rows = slice(i, i + BLOCK)
        for j in range(i, len(size), BLOCK):
            columns = slice(j, j + BLOCK)
            good = _agreeing(sketch[:, rows, None], sketch[:, None, columns]) >= least_bits
            a, b = np.nonzero(good)
            a, b = a + i, b + j
            near = (a < b) & (np.minimum(size[a], size[b]) >= least_ratio * np.maximum(size[a], size[b]))
            if keep is not None:
                near &= keep(a, b)
            left.append(a[near])
            right.append(b[near])
    return np.concatenate(left), np.concatenate(right)


def _few_pairs(starts: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Every two rows of each group of up to ``most`` rows."""
    sizes, left, right = np.diff(starts), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for n in np.unique(sizes[(sizes > 1) & (sizes <= most)]):
        a, b = np.triu_indices(n, 1)
        first = starts[:-1][sizes == n][:, None]
        left.append((first + a).ravel())
        right.append((first + b).ravel())
    return np.concatenate(left), np.concatenate(right)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray, bool]]:
    """Distinct rows of a partition sorted by band and id, with the starts of bands, and whether the first is a part of a larger one."""
    held, ties = None, None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if held is not None:
            table = pa.concat_tables([held, table])
        if not len(table):
            continue
        table = table.combine_chunks()
        band, ids = table["band"].to_numpy(), table["id"].to_numpy()
        new = np.append(True, (band[1:] != band[:-1]) | (ids[1:] != ids[:-1]))
        if not new.all():
            table = table.filter(pa.array(new)).combine_chunks()
            band = band[new]
        starts = np.flatnonzero(np.append(True, band[1:] != band[:-1]))
        last = starts[-1]  # this band may go on in the next batch
        if last:
            yield table.slice(0, last), starts, ties is not None
            ties = None
        held = table.slice(last)
        if len(held) >= PART:
            first = held["band"][0].as_py()
            if ties is None or ties["band"][0].as_py() != first:
                ties = held.slice(0, TIES)
            yield held, np.array([0, len(held)]), True
            held = ties
    if held is not None:
        yield held, np.array([0, len(held)]), ties is not None


def _connected(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` items the smallest one that the pairs of ``a`` and ``b`` reach."""
    label, before = np.arange(n), None
    while before is None or (label != before).any():
        before = label.copy()
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
    return label


def linked_items(items: DataFrame, verify: Callable[[DataFrame], DataFrame], least_bits: int, least_ratio: float, scratch: Scratch,
                 verify_crowds: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """The component of every item that links with another.

    ``items`` holds ``band``, ``id``, ``size``, ``need`` (int) and ``sketch``
    (long), one row for each band of an item; repeated rows do no harm. More
    columns ``sketch...`` may hold further bits of the same minimum hashes.
    Linked items share at least ``need`` bands, the smaller number of the two.
    ``verify`` gets pairs ``a``, ``b`` and returns those that are links.
    ``verify_crowds`` finds the links among items that crowds leave apart: it
    gets pairs that connect all items which could be linked, not every such
    pair, and may return any links that connect what belongs together.
    Returns ``node`` and ``component``.
    """

    connect_only = verify_crowds is not None
    bits = [c for c in items.columns if c.startswith("sketch")]

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts, partial in _parts(batches):
            yield from _choose(table, starts, partial).to_batches()

    def _choose(table: pa.Table, starts: np.ndarray, partial: bool) -> pa.Table:
        ids, size, band, need = (table[c].to_numpy() for c in ("id", "size", "band", "need"))
        sketch = _sketch_of(table)
        a, b = _few_pairs(starts, PAIRS_AN_ITEM * 2)
        near = (_agreeing(sketch[:, a], sketch[:, b]) >= least_bits) & (
            np.minimum(size[a], size[b]) >= least_ratio * np.maximum(size[a], size[b]))
        a, b = a[near], b[near]
        # Not every pair of a larger band is returned, so those that are count in full.
        pairs, crowds = [(a, b, np.minimum(need[a], need[b]))], [np.arange(starts[1] if partial else 0)]
        for i in np.flatnonzero(np.diff(starts) > PAIRS_AN_ITEM * 2):
            own = slice(starts[i], starts[i + 1])
            a, b = _similar(sketch[:, own], size[own], least_bits, least_ratio, None)
            if len(a) > PAIRS_AN_ITEM * (starts[i + 1] - starts[i]):
                crowds.append(starts[i] + np.unique(np.concatenate([a, b])))
                order = np.lexsort((a, b))  # the first partner of each item
                first = order[np.append(True, b[order][1:] != b[order][:-1])]
                a, b = a[first], b[first]
            pairs.append((a + starts[i], b + starts[i], np.zeros(len(a), need.dtype)))
        a, b, needed = (np.concatenate(part) for part in zip(*pairs))
        a, b = ids[a], ids[b]
        crowd = np.concatenate(crowds)
        is_pair = np.arange(len(a) + len(crowd)) < len(a)
        return pa.table([
            np.append(np.minimum(a, b), ids[crowd]), np.append(np.maximum(a, b), ids[crowd]), np.append(needed, need[crowd]),
            *(pa.array(np.append(np.zeros(len(a), x.dtype), x[crowd]), mask=is_pair) for x in (band, size, *sketch.view(np.int64)))],
            ["a", "b", "need", "band", "size", *bits])

    def rest(table: pa.Table, starts: np.ndarray) -> pa.Table | None:
        """Similar pairs of different components among the items of a cell."""
        ids, size, component, side = (table[c].to_numpy() for c in ("a", "size", "component", "side"))
        sketch = _sketch_of(table)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for x, y in zip(starts[:-1], starts[1:]):
            if (component[x:y] == component[x]).all():
                continue
            a, b = _similar(sketch[:, x:y], size[x:y], least_bits, least_ratio, lambda a, b: (
                component[x + a] != component[x + b]) & ((side[x + a] != side[x + b]) | (side[x + a] == 0)))
            if connect_only:
                least = _connected(a, b, y - x)
                b = np.flatnonzero(least != np.arange(y - x))
                a = least[b]
            found.append((ids[a + x], ids[b + x]))
        a, b = (np.concatenate(side) for side in zip(*found))
        return pa.table([np.minimum(a, b), np.maximum(a, b)], ["a", "b"]) if len(a) else None

    items = items.select("band", "id", "size", "need", *bits)
    # Pairs, and the items of crowds (with their band) in both columns.
    schema = "a long, b long, need int, band long, size int, " + ", ".join(f"{c} long" for c in bits)
    found = scratch.write(items.repartition("band").sortWithinPartitions("band", "id").mapInArrow(pair, schema), "pairs")
    counted = found.where("band IS NULL").groupBy("a", "b").agg(F.count("*").alias("n"), F.min("need").alias("need")).where("n >= need")
    links = scratch.write(verify(counted.select("a", "b")), "links")
    crowd = found.where("band IS NOT NULL").select("a", "band", "size", *bits).distinct()
    if crowd.isEmpty():
        return connected_components(links, scratch)
    known = scratch.write(connected_components(links, scratch, "first"), "known").withColumnRenamed("node", "a")
    crowd = scratch.write(crowd.join(known, "a", "left").withColumn("component", F.coalesce("component", "a")), "crowd")
    mixed = crowd.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y").select("band")
    cells = meet(crowd.join(mixed, "band"), ["band"], "a", PART // 2)
    left = scratch.write(map_groups(cells.select("cell", "a", "size", "component", "side", *bits), "cell", rest, "a long, b long").distinct(), "rest")
    return connected_components(links.union((verify_crowds or verify)(left)), scratch)
