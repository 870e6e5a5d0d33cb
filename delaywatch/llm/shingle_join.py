"""Near-duplicate documents by a Jaccard join over word n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaywatch.llm.banded_pairs import bits_shared, linked_items, sketches
from delaywatch.llm.cells import map_groups, meet
from delaywatch.llm.components import connected_components
from delaywatch.llm.overlaps import smallest_reached
from delaywatch.llm.scratch import Scratch
from delaywatch.llm.sieve import rows_with_ids
from delaywatch.llm.words import Words, distinct, mix, words_of
from delaywatch.session import ship_package

#: Counters of the sketches that estimate how common words and n-grams are.
SKETCH = 1 << 18

#: Half the documents that are compared with each other at once.
CELL_ROWS = 512

#: Shared n-grams by which a pair must be found, where its sets are large enough.
NEED = 4


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of the ``n`` words from each word on."""
    joined = np.zeros(max(0, len(hashes) - n + 1), np.uint64)
    for k in range(n):
        joined = mix(joined + hashes[k : k + len(joined)] + np.uint64(k + 1))
    return joined


def shingle_sets(words: Words, n: int) -> list[np.ndarray]:
    """The distinct n-grams of each document as sorted hashes; fewer words than ``n`` are one n-gram."""
    hashes, joined = words.hashes, ngrams(words.hashes, n)
    sets, at = [], 0
    for count in words.counts.tolist():
        if count >= n:
            sets.append(distinct(joined[at : at + count - n + 1]))
        elif count:
            short = np.uint64(0)
            for k in range(count):
                short = mix(short + hashes[at + k : at + k + 1] + np.uint64(k + 1))
            sets.append(short)
        else:
            sets.append(hashes[:0])
        at += count
    return sets


def _sketches(texts: DataFrame, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Occurrences of words and of n-grams over all texts, each in SKETCH classes by hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 * SKETCH, np.int64)
        for batch in batches:
            for words in words_of(batch.column(0)):
                for half, hashes in enumerate((words.hashes, ngrams(words.hashes, n))):
                    total[half * SKETCH : (half + 1) * SKETCH] += np.bincount((hashes % SKETCH).view(np.int64), minlength=SKETCH)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["at", "n"])

    counts = texts.mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    sketch = np.zeros(2 * SKETCH)
    sketch[counts["at"].to_numpy()] = counts["n"].to_numpy()
    return sketch[:SKETCH], sketch[SKETCH:]


def near_duplicate_documents(docs: DataFrame, n: int = 5, least_percent: int = 80,
                             id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Documents linked where 100 * shared n-grams >= ``least_percent`` * n-grams of either.

    Words are longest runs without ASCII white space, with A-Z in lower case.
    Returns one row per document: the id, ``n_shingles`` (distinct n-grams) and
    ``component_id`` (the smallest id reachable by links, itself included). A
    document with fewer than ``n`` words has one n-gram, its whole text; one
    without words, or without text, has none and links with nothing. Rows
    without an id are left out.

    The documents and their n-grams are a sparse incidence matrix. A linked
    pair shares most n-grams, and so some of the few that are rarest in each
    of its documents: only those columns are multiplied. How rare an n-gram is
    comes from counts over all documents.
    """
    spark = docs.sparkSession
    ship_package(spark)
    scratch = Scratch(spark, "shingle-join")
    texts = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    word_counts, ngram_counts = _sketches(texts.select("text"), n)
    # Eighths of a power of two; n-grams count as common from four times the mean on.
    word_levels = np.round(8 * np.log2(word_counts + 1)).astype(np.uint64)
    ngram_levels = np.round(8 * np.log2(np.maximum(1, ngram_counts / (4 * ngram_counts.mean() + 1)))).astype(np.uint64)

    def ranked(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Each document's distinct n-grams, and their places in an order that all documents share, rare ones first.

        First come n-grams of no common class, by the counts of their words; then by hash.
        """
        level = word_levels[words.hashes % SKETCH]
        joined = ngrams(words.hashes, n)
        order = ngram_levels[joined % SKETCH] << np.uint64(12)
        for k in range(n):
            order += level[k : k + len(joined)]
        order = order << np.uint64(40) | joined >> np.uint64(24)
        at = 0
        for own, count in zip(shingle_sets(words, n), words.counts.tolist()):
            yield own, distinct(order[at : at + count - n + 1]) if count >= n else own >> np.uint64(1)
            at += count

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, need, p, q, columns, sets, sketch = [], [], [], [], [], [], []
            for words in words_of(batch.column(1)):
                for own, order in ranked(words):
                    shared = -(-least_percent * len(own) // 100)  # with any document it links with
                    enough = min(NEED, shared)
                    take = len(own) - shared + enough
                    columns.append(order[:take].view(np.int64))
                    size.append(len(own))
                    need.append(enough)
                    sets.append(own)
                    p.append(int(own.sum(dtype=np.uint64).view(np.int64)))
                    q.append(int(mix(own + np.uint64(1)).sum(dtype=np.uint64).view(np.int64)))
                full, sets = [len(own) > 0 for own in sets], [own for own in sets if len(own)]
                drawn = np.zeros(len(full), np.int64)
                if sets:
                    drawn[full] = sketches(np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])]))
                sketch, sets = [*sketch, drawn], []
            ends = np.cumsum([0, *map(len, columns)])
            flat = np.concatenate(columns) if columns else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size, pa.int32()), pa.array(need, pa.int32()), pa.array(p, pa.int64()), pa.array(q, pa.int64()),
                 pa.array(np.concatenate([np.zeros(0, np.int64), *sketch])),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))], ["id", "size", "need", "p", "q", "sketch", "columns"])

    sets = scratch.write(texts.mapInArrow(rarest, "id long, size int, need int, p long, q long, sketch long, columns array<long>"), "sets")
    # Documents with equal sets are compared once.
    equal = scratch.write(sets.where("size > 0").groupBy("p", "q").agg(F.min("id").alias("first")), "equal")
    incidence = sets.join(equal.select(F.col("first").alias("id")), "id").select(F.explode("columns").alias("band"), "id", "sketch", "size", "need")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                a, b = (next(own for words in words_of(batch.column(c).slice(k, 1)) for own in shingle_sets(words, n)) for c in ("text_a", "text_b"))
                shared = len(np.intersect1d(a, b, assume_unique=True))
                if 100 * shared >= least_percent * (len(a) + len(b) - shared):
                    yield batch.select(["a", "b"]).slice(k, 1)

    def verify(pairs: DataFrame) -> DataFrame:
        """The pairs that share enough of all their n-grams."""
        pairs = scratch.write(pairs, f"unverified-{len(scratch.made)}")
        ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        found = scratch.write(rows_with_ids(texts, ids, "id").dropDuplicates(["id"]), f"texts-{len(scratch.made)}")
        of = {c: found.select(F.col("id").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab"}
        return pairs.join(of["a"], "a").join(of["b"], "b").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")

    def compare_cells(table: pa.Table, starts: np.ndarray) -> pa.Table:
        sets = [own for words in words_of(table["text"]) for own in shingle_sets(words, n)]
        return smallest_reached(table["node"].to_numpy(), sets, starts, least_percent)

    def verify_crowds(pairs: DataFrame) -> DataFrame:
        """Links among documents that many pairs connect: each text is sent to a few cells, and a matrix product compares all in a cell."""
        families = scratch.write(connected_components(pairs, scratch, "families"), "families")
        cells = meet(families, ["component"], "node", CELL_ROWS).select("cell", "node")
        found = rows_with_ids(texts, families.select(F.col("node").alias("id")), "id").dropDuplicates(["id"]).withColumnRenamed("id", "node")
        return map_groups(cells.join(found, "node"), "cell", compare_cells, "a long, b long").where("a != b")

    reached = linked_items(incidence, verify, bits_shared(least_percent / 100), least_percent / 100, scratch, verify_crowds)
    return (sets.select("id", "size", "p", "q").join(equal, ["p", "q"], "left")
            .join(reached.withColumnRenamed("node", "first"), "first", "left")
            .select(F.col("id").alias(id_column), F.col("size").cast("long").alias("n_shingles"),
                    F.coalesce("component", "first", "id").alias("component_id")))
