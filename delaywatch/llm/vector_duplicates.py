"""Near-duplicate embeddings by Euclidean p-stable hashing.

Unit vectors are projected on random directions; each projection is cut into
steps of equal width, and vectors whose steps agree on all directions of a
table share a bucket. Vectors that share a bucket in any table are compared
exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaywatch.llm.cells import map_groups, meet
from delaywatch.llm.components import connected_components
from delaywatch.llm.scratch import Scratch
from delaywatch.llm.vector_search import finite_vectors
from delaywatch.llm.words import mix
from delaywatch.session import ship_package

#: With these settings a pair of cosine 0.93 shares a bucket with a probability of 0.95, one of 0.97 or more practically always.
TABLES, DIRECTIONS, WIDTH = 40, 16, 2.0

#: Rows of a bucket that are compared at once.
CELL_ROWS = 1024


def bucket_hashes(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """One bucket per table (columns) for each unit vector (rows)."""
    random = np.random.default_rng([seed, x.shape[1]])
    directions = random.standard_normal((x.shape[1], TABLES * DIRECTIONS))
    steps = np.floor((x @ directions + random.uniform(0, WIDTH, TABLES * DIRECTIONS)) / WIDTH).astype(np.int64)
    hashes = np.zeros((len(x), TABLES), np.uint64)
    for k in range(DIRECTIONS):
        hashes = mix(hashes + steps[:, k::DIRECTIONS].view(np.uint64) + np.uint64(k + 1))
    return hashes.view(np.int64)


def _compare(x: np.ndarray, hashes: np.ndarray, table: int, side: np.ndarray, ids: np.ndarray, copies: np.ndarray, least: float):
    """Links of the rows of one cell: (id, linked vectors first met in this table, smallest id linked through this cell)."""
    if len(x) < 2:
        return None
    linked = x @ x.T >= least
    linked &= (side[:, None] != side[None, :]) | (side == 0)[:, None]
    np.fill_diagonal(linked, False)
    own = np.flatnonzero(linked.any(axis=1))
    if not len(own):
        return None
    linked = linked[np.ix_(own, own)]
    ids, copies, hashes = ids[own], copies[own], hashes[own, :table]
    smallest, before = ids, None
    while before is None or (smallest != before).any():
        before = smallest
        smallest = np.minimum(smallest, np.where(linked, smallest, np.iinfo(np.int64).max).min(axis=1))
    count = np.zeros(len(ids), np.int64)
    for i in range(len(ids)):
        others = np.flatnonzero(linked[i])
        new = ~(hashes[others] == hashes[i]).any(axis=1)  # pairs that share an earlier bucket are counted there
        count[i] = copies[others[new]].sum()
    return ids, count, smallest


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = 0.93, id_column: str = "vec_id",
                           vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """Links between vectors of the same label whose cosine, in double precision, is at least ``least_cosine``.

    Returns one row per vector: the id, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest id reachable by links, itself
    included) and ``kept`` (whether that is its own). Vectors that are null,
    empty or zero or hold a null or non-finite component, and vectors without
    a label, link with nothing. Equal vectors are compared once; their links
    are counted one by one.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    scratch = Scratch(spark, "vector-duplicates")
    x = F.col("x")
    rows = finite_vectors(vectors, id_column, vector_column).where(F.col(label_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).alias("label"), F.col(vector_column).cast("array<double>").alias("x"))
    rows = rows.where(F.exists(x, lambda v: v != 0)).withColumns({"p": F.xxhash64(F.lit(1), x), "q": F.xxhash64(F.lit(2), x)})
    distinct = rows.groupBy("label", "p", "q").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("x").alias("x"))

    def add_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("x")
            size = np.diff(x.offsets.to_numpy())
            hashes = np.zeros((len(x), TABLES), np.int64)
            unit: list = [None] * len(x)
            for n in np.unique(size):
                at = np.flatnonzero(size == n)
                part = np.stack([x[int(i)].values.to_numpy() for i in at])
                part = part / np.abs(part).max(axis=1, keepdims=True)
                part /= np.linalg.norm(part, axis=1, keepdims=True)
                hashes[at] = bucket_hashes(part)
                for i, row in zip(at, part):
                    unit[i] = row
            columns = [*batch.columns[:-1], pa.array(unit, pa.list_(pa.float64())), pa.array(list(hashes), pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "x", "hashes"])

    label = rows.schema["label"].dataType.simpleString()
    distinct = scratch.write(
        distinct.mapInArrow(add_hashes, f"label {label}, p long, q long, id long, copies long, x array<double>, hashes array<long>"), "distinct")
    buckets = distinct.select("id", F.hash("label", F.size("x")).alias("kind"), F.posexplode("hashes").alias("table", "bucket"))
    members = meet(buckets, ["kind", "table", "bucket"], "id", CELL_ROWS).select("id", "table", "cell", "side")

    def compare(table: pa.Table, starts: np.ndarray) -> pa.Table | None:
        ids, tables, side, copies = (table[c].to_numpy() for c in ("id", "table", "side", "copies"))
        labels = table["label"].to_pylist()
        x, hashes = (table[c].chunk(0) for c in ("x", "hashes"))
        at, values = x.offsets.to_numpy(), x.values.to_numpy()
        hashes = hashes.values.to_numpy()[hashes.offsets.to_numpy()[0] :].reshape(-1, TABLES)
        found = []
        for a, b in zip(starts[:-1], starts[1:]):
            if len(set(labels[a:b])) == 1 and (at[b] - at[a]) % (b - a) == 0:
                part = values[at[a] : at[b]].reshape(b - a, -1)
                found.append(_compare(part, hashes[a:b], tables[a], side[a:b], ids[a:b], copies[a:b], least_cosine))
        found = [f for f in found if f]
        return pa.table([np.concatenate(c) for c in zip(*found)], ["id", "n", "smallest"]) if found else None

    links = scratch.write(map_groups(members.join(distinct.drop("p", "q"), "id"), "cell", compare, "id long, n long, smallest long"), "links")
    reached = connected_components(links.select(F.col("id").alias("a"), F.col("smallest").alias("b")), scratch)
    found = (distinct.select("label", "p", "q", F.col("id").alias("first"), "copies")
             .join(links.groupBy(F.col("id").alias("first")).agg(F.sum("n").alias("n")), "first", "left")
             .join(reached.withColumnRenamed("node", "first"), "first", "left"))
    linked = rows.select("id", "label", "p", "q").join(found, ["label", "p", "q"]).select(
        F.col("id").alias("linked_id"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first").alias("component_id"))
    every = vectors.select(F.col(id_column).cast("long").alias(id_column))
    component = F.coalesce("component_id", id_column)
    return every.join(linked, F.col(id_column) == F.col("linked_id"), "left").select(
        id_column, F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (F.col(id_column) == component).alias("kept"))
