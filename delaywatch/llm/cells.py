"""Compares the rows of large groups with each other, in cells of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def meet(rows: DataFrame, keys: list[str], member: str, limit: int) -> DataFrame:
    """Deal rows to cells so that every two rows with equal ``keys`` meet in one cell.

    Adds ``cell`` and ``side``. A group of more than ``limit`` rows is split by
    a hash of ``member``; each part has a cell of its own (side 0), and each
    two parts have a cell in which only rows of different sides (1 and 2) are
    to be compared. Groups of one row are left out.
    """
    sizes = rows.groupBy(*keys).agg(F.ceil(F.count("*") / limit).cast("int").alias("parts"), F.count("*").alias("n")).where("n > 1").drop("n")
    own = F.pmod(F.xxhash64(member), "parts").cast("int")
    return (rows.join(sizes, keys).withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumn("cell", F.xxhash64(*keys, F.least("own", "other"), F.greatest("own", "other")))
            .withColumn("side", F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2))
            .drop("own", "other", "parts"))


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of a sorted partition, cut only where the first column changes."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        key = batch.column(0).to_numpy()
        if held and held[-1].column(0)[-1].as_py() != key[0]:
            yield pa.Table.from_batches(held)
            held = []
        changes = np.flatnonzero(key[1:] != key[:-1]) + 1
        if len(changes):
            yield pa.Table.from_batches([*held, batch.slice(0, changes[-1])])
            held = []
        held.append(batch.slice(changes[-1] if len(changes) else 0))
    if held:
        yield pa.Table.from_batches(held)


def map_groups(rows: DataFrame, key: str, function: Callable[[pa.Table, np.ndarray], pa.Table | None], schema: str) -> DataFrame:
    """Apply ``function`` to tables that hold whole groups of rows with equal ``key`` (long).

    It gets the rows, ``key`` first and sorted by it, and where each group
    starts, with the number of rows at the end. Many small groups come
    together in one call.
    """
    rows = rows.select(key, *[c for c in rows.columns if c != key])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches):
            table = table.combine_chunks()
            value = table.column(0).to_numpy()
            starts = np.concatenate([[0], np.flatnonzero(value[1:] != value[:-1]) + 1, [len(value)]])
            if (out := function(table, starts)) is not None:
                yield from out.to_batches()

    return rows.repartition(key).sortWithinPartitions(key).mapInArrow(run, schema)
