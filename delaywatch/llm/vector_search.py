"""Exact nearest vectors by inner product, pruned with segment statistics.

A vector is cut into segments. The means and deviations of two vectors'
segments bound their distance from below, and so their inner product from
above. Candidates are bounded with few segments, then with many, and only
those that may still enter a query's best are computed in full.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delaywatch.session import ship_package

#: Segments of the two resolutions.
LEVELS = (4, 16)

#: Rows of a block of queries and of a block of candidates.
BLOCK = 2048


def finite_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Rows with an id and a vector that is not null or empty and whose components are all finite."""
    fine = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vectors.where(F.col(id_column).isNotNull() & (F.size(vector_column) > 0) & fine)


def segment_bounds(x: np.ndarray, segments: int) -> np.ndarray:
    """Rows whose inner products are upper bounds of those of ``x``.

    For each segment the mean times the root of its length, and the length of
    the deviation from the mean: by Cauchy-Schwarz the deviations contribute
    at most the product of their lengths.
    """
    out = []
    for part in np.array_split(x, min(segments, x.shape[1]), axis=1):
        mean = part.mean(axis=1, keepdims=True)
        out += [mean[:, 0] * np.sqrt(part.shape[1]), np.sqrt(np.square(part - mean).sum(axis=1))]
    return np.stack(out, axis=1)


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, k: int) -> list[tuple]:
    """(query, row, score) of each query's ``k`` best rows other than itself; ties go to the smaller row id."""
    order = np.argsort(row_ids)
    rows, row_ids = rows[order], row_ids[order]
    coarse_q, fine_q = (segment_bounds(queries, s) for s in LEVELS)
    coarse, fine = (segment_bounds(rows, s) for s in LEVELS)
    slack = 1e-9 * np.sqrt(np.square(rows).sum(axis=1).max()) * np.sqrt(np.square(queries).sum(axis=1)) + 1e-9
    limits, found = coarse_q @ coarse.T, []
    for q, (query, limit) in enumerate(zip(queries, limits)):
        limit[row_ids == query_ids[q]] = -np.inf
        least = -np.inf
        if len(rows) > k:
            likely = np.argpartition(-limit, k - 1)[:k]
            if limit[likely].min() > -np.inf:  # k other rows have at least this score
                least = (rows[likely] @ query).min()
        left = np.flatnonzero((limit >= least - slack[q]) & (limit > -np.inf))
        left = left[fine[left] @ fine_q[q] >= least - slack[q]]
        scores = rows[left] @ query
        top = np.argsort(-scores, kind="stable")[:k]
        found += [(query_ids[q], row_ids[i], s) for i, s in zip(left[top], scores[top])]
    return found


def top_inner_products(vectors: DataFrame, is_query, k: int, scale: int = 256,
                       id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest inner product for each query, by components ``floor(scale * x)``.

    ``is_query``: a condition that marks the queries among the rows; all other
    rows are candidates, and so are the other queries. Returns ``query_id``,
    ``rank`` (from 1), the row's id and ``score`` (long). Ties go to the
    smaller id; a query with fewer candidates gets all. Vectors that are null
    or empty or hold a null or non-finite component take no part, and vectors
    are compared only with those of the same number of components.
    """
    ship_package(vectors.sparkSession)
    rows = finite_vectors(vectors, id_column, vector_column).select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("x"), F.size(vector_column).alias("dims"),
        F.coalesce(is_query, F.lit(False)).alias("asks"))
    size = rows.agg(F.count("*").alias("rows"), F.count_if("asks").alias("queries")).first()
    row_blocks, query_blocks = (max(1, -(-n // BLOCK)) for n in size)

    def cells(df: DataFrame, own: int, others: int, query: bool) -> DataFrame:
        mine = F.pmod(F.xxhash64("id"), F.lit(own))
        other = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        a, b = (mine, F.col("other")) if query else (F.col("other"), mine)
        return df.select("*", other.alias("other")).select("dims", a.alias("a"), b.alias("b"), "id", "x", F.lit(query).alias("query"))

    def search(cell: pd.DataFrame) -> pd.DataFrame:
        x = np.floor(np.stack(cell["x"].to_numpy()).astype(np.float64) * scale)
        ids, query = cell["id"].to_numpy(), cell["query"].to_numpy()
        found = best_in_block(x[query], ids[query], x[~query], ids[~query], k) if query.any() and not query.all() else []
        return pd.DataFrame(found, columns=["query_id", "id", "score"])

    found = (cells(rows.where("asks"), query_blocks, row_blocks, True)
             .unionByName(cells(rows, row_blocks, query_blocks, False))
             .groupBy("dims", "a", "b").applyInPandas(search, "query_id long, id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_column), "score"))
