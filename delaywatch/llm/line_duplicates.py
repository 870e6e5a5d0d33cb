"""Near-duplicate lines across all documents by MinHash.

Lines are sets of character shingles. Signatures of minimum hashes are cut
into bands; lines that agree on a band are compared exactly, linked lines are
joined by a distributed union-find, and one line of each component is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaywatch.llm.banded_pairs import SKETCH_BITS, linked_items
from delaywatch.llm.cells import map_groups, meet
from delaywatch.llm.components import connected_components
from delaywatch.llm.overlaps import smallest_reached
from delaywatch.llm.scratch import Scratch
from delaywatch.llm.sieve import rows_with_ids
from delaywatch.llm.words import distinct, fold_case, is_space, mix, range_hashes, slices, text_buffers
from delaywatch.session import ship_package

#: Characters of a shingle, so few that lines of 40 characters stay similar when one changes. A shorter line is equal to another or unlike it.
#: It is a power of two.
SHINGLE = 4

#: Lines of similarity 0.8 agree on a band with a probability of 0.99, lines of 0.5 with 0.32, of 0.3 with 0.03.
BANDS, BAND_ROWS = 12, 5

#: Minimum hashes, of which the sketches hold two bits each, in which lines of similarity 0.8 differ by chance once in several thousand pairs or less.
HASHES_APART = 19

#: Half the lines of a crowd that are compared with each other at once.
CELL_ROWS = 512

_BASE = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = np.random.default_rng(8).integers(0, 1 << 31, BANDS * BAND_ROWS, np.uint32) * np.uint32(2) + np.uint32(1)


def _shingles(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of the SHINGLE characters from each character on, and where in the UTF-8 bytes the characters start."""
    starts = np.flatnonzero((data & np.uint8(0xC0)) != 0x80)
    letters = data[starts].astype(np.uint64)
    if len(starts) < len(data):  # the bytes of a character as one number
        width = np.diff(np.append(starts, len(data)))
        for k in range(1, 4):
            longer = np.flatnonzero(width > k)
            letters[longer] |= data[starts[longer] + k].astype(np.uint64) << np.uint64(8 * k)
    hashes, width = letters, 1
    while width < SHINGLE:  # each step doubles the characters that a hash covers
        hashes = hashes[:-width] * _BASE ** np.uint64(width) + hashes[width:] if len(hashes) > width else hashes[:0]
        width *= 2
    return mix(hashes), starts


def _lines_of(texts: pa.Array) -> Iterator[tuple]:
    """For some documents at a time: row and number of each line that is not blank, its start, end and hash, and the bytes.

    A line is taken without white space at its ends and with A-Z in lower case.
    """
    data, offsets = text_buffers(texts)
    for i, j in slices(offsets):
        part, at = fold_case(data[offsets[i] : offsets[j]]), offsets[i : j + 1] - offsets[i]
        starts = np.unique(np.concatenate([at[:-1], np.flatnonzero(part == 10) + 1]))
        starts = starts[starts < len(part)]
        inside = np.flatnonzero(~is_space(part))
        bounds = np.searchsorted(inside, np.append(starts, len(part)))
        full = bounds[1:] > bounds[:-1]
        row = np.searchsorted(at, starts, "right") - 1
        number = np.arange(len(starts)) - np.searchsorted(starts, at[row])
        first, last = inside[bounds[:-1][full]], inside[bounds[1:][full] - 1] + 1
        yield i + row[full], number[full], first, last, range_hashes(part, first, last).view(np.int64), part


def _distinct_in(hashes: np.ndarray, count: np.ndarray) -> np.ndarray:
    """How many distinct hashes each range has; the ranges lie one after another and hold ``count`` hashes each."""
    bits = np.uint64(max(20, len(count).bit_length()))
    keys = hashes >> bits
    keys |= np.repeat(np.arange(len(count), dtype=np.uint64) << (np.uint64(64) - bits), count)
    keys.sort()
    new = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    ends = np.cumsum(count)
    return np.add.reduceat(new, ends - count, dtype=np.int64) if len(count) else ends


def _bands(part: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Which lines have SHINGLE characters or more, their band hashes, one row of BANDS for each, two sketches and numbers of distinct shingles.

    The lines do not overlap and come in the order of the text.
    """
    shingles, starts = _shingles(part)
    first, last = np.searchsorted(starts, first), np.searchsorted(starts, last)
    long = np.flatnonzero(last - first >= SHINGLE)
    first, last = first[long], last[long] - SHINGLE + 1
    if not len(long):
        return long, np.zeros((0, BANDS), np.int64), np.zeros((2, 0), np.int64), np.zeros(0, np.int64)
    # Shingles within lines, one line after another.
    edges = np.zeros(len(shingles) + 1, np.int8)
    edges[first] += 1
    edges[last] -= 1
    shingles = shingles[np.cumsum(edges[:-1], dtype=np.int8).view(bool)]
    count = last - first
    hashed, at = (shingles >> np.uint64(32)).astype(np.uint32), np.cumsum(count) - count
    least, product = np.empty((len(_FACTORS), len(long)), np.uint32), np.empty_like(hashed)
    for k, factor in enumerate(_FACTORS):
        np.minimum.reduceat(np.multiply(hashed, factor, out=product), at, out=least[k])
    key = np.repeat(np.arange(BANDS, dtype=np.uint64)[:, None], len(long), axis=1)
    for row in range(BAND_ROWS):
        key = mix(key + least[row::BAND_ROWS])
    spread, sketch = least * np.uint32(0x9E3779B1), np.zeros((2, len(long)), np.uint64)
    for k in range(2):
        for bit in spread >> np.uint32(31 - k) & np.uint32(1):
            sketch[k] = sketch[k] << np.uint64(1) | bit
    return long, np.ascontiguousarray(key.T).view(np.int64), sketch.view(np.int64), _distinct_in(shingles, count)


def _sets_of(texts: pa.Array) -> np.ndarray:
    """The distinct shingles of each text, sorted, with the number of the text in the upper 20 bits."""
    data, offsets = text_buffers(texts)
    offsets, data = offsets - offsets[0], data[offsets[0] : offsets[-1]]
    hashes, starts = _shingles(data)
    at = np.searchsorted(starts, offsets)
    row = np.repeat(np.arange(len(at) - 1, dtype=np.uint64) << np.uint64(44), np.diff(at))[: len(hashes)]
    whole, ends = np.ones(at[-1], bool), at[1:][at[1:] > 0]
    for k in range(1, SHINGLE):  # not over the end of a text
        whole[np.maximum(ends - k, 0)] = False
    whole = whole[: len(hashes)]
    return distinct(row[whole] | hashes[whole] >> np.uint64(20))


def _similarities(a: pa.Array, b: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each two texts, how many distinct shingles they share and how many either has."""
    def count(keys: np.ndarray) -> np.ndarray:
        return np.bincount((keys >> np.uint64(44)).astype(np.int64), minlength=len(a))

    x, y = _sets_of(a), _sets_of(b)
    shared = count(np.intersect1d(x, y, assume_unique=True))
    return shared, count(x) + count(y) - shared


def duplicate_lines(docs: DataFrame, least_percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of lines whose shingles have a Jaccard similarity of at least ``least_percent`` / 100, through other lines if need be.

    Returns one row per line that is not blank: the document's id, ``line``
    (from 0), ``kept_doc`` and ``kept_line`` (the first line of its group, in
    order of ids and lines) and ``kept`` (whether it is that line). Case of
    A-Z and white space at the ends make no difference. Documents without text
    have no lines; rows without an id are left out. Lines are told apart by
    64-bit hashes.
    """
    spark = docs.sparkSession
    ship_package(spark)
    scratch = Scratch(spark, "line-duplicates")
    texts = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, line, _, _, ids, _ in _lines_of(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), pa.array(line, pa.int32()), pa.array(ids)], ["doc", "line", "id"])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The bands of each line, of a line that repeats within some documents once."""
        for batch in batches:
            for _, _, first, last, ids, part in _lines_of(batch.column(0)):
                once = np.sort(np.unique(ids, return_index=True)[1])
                ids = ids[once]
                long, bands, sketch, size = _bands(part, first[once], last[once])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bands.ravel()), *(pa.array(np.repeat(x, BANDS)) for x in (ids[long], *sketch, size.astype(np.int32)))],
                    ["band", "id", "sketch", "sketch_2", "size"])

    lines = scratch.write(texts.mapInArrow(number, "doc long, line int, id long"), "lines")
    firsts = scratch.write(lines.groupBy("id").agg(F.min(F.struct("doc", "line")).alias("at")).select("id", "at.*"), "firsts")

    def load(ids: DataFrame) -> DataFrame:
        """The text of each line, from the document that has it first."""
        wanted = firsts.join(ids, "id").groupBy("doc").agg(F.collect_list("id").alias("ids"))

        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                wanted = [set(x) for x in batch.column(0).to_pylist()]
                found: list[tuple[int, str]] = []
                for row, _, first, last, line, part in _lines_of(batch.column(1)):
                    for r, a, b, x in zip(row.tolist(), first.tolist(), last.tolist(), line.tolist()):
                        if x in wanted[r]:
                            wanted[r].remove(x)
                            found.append((x, part[a:b].tobytes().decode("utf-8", "replace")))
                yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.string())], ["id", "text"])

        return rows_with_ids(texts, wanted.select("doc"), "doc").join(wanted, "doc").select("ids", "text").mapInArrow(cut, "id long, text string")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = sum(np.diff(text_buffers(batch.column(c))[1]) for c in ("text_a", "text_b"))
            for i, j in slices(np.append(0, np.cumsum(sizes))):
                some = batch.slice(i, j - i)
                shared, either = _similarities(some.column("text_a"), some.column("text_b"))
                yield some.select(["a", "b"]).filter(pa.array(100 * shared >= least_percent * either))

    def verify(pairs: DataFrame) -> DataFrame:
        """The pairs that are as similar as asked, by their whole sets of shingles."""
        pairs = scratch.write(pairs, f"unverified-{len(scratch.made)}")
        found = scratch.write(load(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()), f"texts-{len(scratch.made)}")
        of = {c: found.select(F.col("id").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab"}
        return pairs.join(of["a"], "a").join(of["b"], "b").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")

    def compare_cells(table: pa.Table, starts: np.ndarray) -> pa.Table:
        sets = _sets_of(table["text"].combine_chunks())
        own = np.searchsorted(sets >> np.uint64(44), np.arange(1, len(table), dtype=np.uint64))
        return smallest_reached(table["node"].to_numpy(), np.split(sets & np.uint64((1 << 44) - 1), own), starts, least_percent)

    def verify_crowds(pairs: DataFrame) -> DataFrame:
        """Links among lines that many pairs connect: each text is sent to a few cells, and all texts of a cell are compared."""
        families = scratch.write(connected_components(pairs, scratch, "families"), "families")
        cells = meet(families, ["component"], "node", CELL_ROWS).select("cell", "node")
        found = load(families.select(F.col("node").alias("id"))).withColumnRenamed("id", "node")
        return map_groups(cells.join(found, "node"), "cell", compare_cells, "a long, b long").where("a != b")

    items = texts.select("text").mapInArrow(sign, "band long, id long, sketch long, sketch_2 long, size int").withColumn("need", F.lit(1))
    groups = scratch.write(linked_items(items, verify, SKETCH_BITS - HASHES_APART, least_percent / 100, scratch, verify_crowds), "groups")
    group = F.coalesce("component", "id")
    first = (firsts.join(groups, firsts.id == groups.node, "left").withColumn("group", group)
             .groupBy("group").agg(F.min(F.struct("doc", "line")).alias("first")))
    return (lines.join(groups, lines.id == groups.node, "left").withColumn("group", group).join(first, "group")
            .select(F.col("doc").alias(id_column), "line", F.col("first.doc").alias("kept_doc"), F.col("first.line").alias("kept_line"),
                    ((F.col("doc") == F.col("first.doc")) & (F.col("line") == F.col("first.line"))).alias("kept")))


def drop_duplicate_lines(docs: DataFrame, least_percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without lines that repeat an earlier one.

    All columns stay as they are but for the text. Documents that lose every
    line are left out; documents without repeated lines, without text or
    without an id stay unchanged. Repeated rows of a document are treated alike.
    """
    found = duplicate_lines(docs, least_percent, id_column, text_column)
    drop = found.groupBy(F.col(id_column).alias("_doc")).agg(
        F.collect_set(F.when(~F.col("kept"), F.col("line"))).alias("_drop"), F.count_distinct("line").alias("_lines"))
    joined = docs.join(drop.where(F.size("_drop") > 0), F.col(id_column) == F.col("_doc"), "left")
    joined = joined.where(F.col("_doc").isNull() | (F.size("_drop") < F.col("_lines")))
    gone = F.map_from_arrays("_drop", F.transform("_drop", lambda x: F.lit(True)))
    rest = F.array_join(F.filter(F.split(text_column, "\n", -1), lambda _, i: ~F.map_contains_key(gone, i)), "\n")
    return joined.withColumn(text_column, F.when(F.col("_doc").isNull(), F.col(text_column)).otherwise(rest)).select(*docs.columns)
