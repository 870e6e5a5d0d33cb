"""Writes the token ids of documents to compact files and reads them back.

A file is a Parquet table of blocks; a block holds whole documents, in
ascending order of their ids:

* ``documents``, ``lengths``: the documents' ids and their numbers of tokens;
* ``control``: two bits per token, its number of bytes less one, four tokens to a byte, the first in the lowest bits;
* ``data``: the tokens' bytes, lowest first.

A token is stored as its rank by frequency in the corpus, so that common
tokens take one byte. The ranks are in a table of their own, ``ranks``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaywatch.llm.scratch import Scratch
from delaywatch.llm.token_ids import worker_encoder
from delaywatch.llm.words import slices
from delaywatch.session import ship_package

#: A block holds up to this many tokens; a longer document is a block of its own.
BLOCK_TOKENS = 1 << 18

BLOCK = ("shard int, before long, tokens long, documents array<long>, lengths array<long>, "
         "control binary, data binary")

#: The byte lengths of the four tokens that a control byte describes.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + np.uint8(1)


def encode_block(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit values."""
    values = np.ascontiguousarray(values, "<u4")
    codes = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    padded = np.zeros(-(-len(codes) // 4) * 4, np.uint8)
    padded[: len(codes)] = codes
    control = padded.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    used = np.arange(4, dtype=np.uint8) <= codes[:, None]
    return control.astype(np.uint8).tobytes(), values.view(np.uint8).reshape(-1, 4)[used].tobytes()


def decode_block(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` values that ``encode_block`` was given."""
    length = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    ends = np.cumsum(length, dtype=np.int64)
    at = ends - length
    data = np.frombuffer(data, np.uint8)
    values = data[at].astype(np.uint32)
    for k in range(1, int(length.max(initial=1))):
        more = np.flatnonzero(length > k)
        values[more] |= data[at[more] + k].astype(np.uint32) << np.uint32(8 * k)
    return values


def _id_type(tokenizer: str, end_id: int) -> np.dtype:
    """Two bytes where the vocabulary allows, else four."""
    from tokenizers import Tokenizer

    return np.dtype("<u2" if max(end_id, *Tokenizer.from_str(tokenizer).get_vocab().values()) < 1 << 16 else "<u4")


def _ids_of(column: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """The ids in a column of binary values, and where each row's start, with their number at the end."""
    if not len(column):
        return np.zeros(0, kind), np.zeros(1, np.int64)
    _, offsets, data = column.cast(pa.large_binary()).buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, kind, (at[-1] - at[0]) // kind.itemsize, at[0]), (at - at[0]) // kind.itemsize


def _encode_texts(docs: DataFrame, tokenizer: str, end_id: int, kind: np.dtype) -> DataFrame:
    """``id`` and ``ids`` of every row of ``docs`` (an id and a text), the end id included."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer, lower=False)
        for batch in batches:
            for part in encoder.encode(batch.column(1)):
                ids = np.insert(part.ids, np.cumsum(part.counts), end_id).astype(kind)
                at = np.concatenate([[0], np.cumsum(part.counts + 1)]) * kind.itemsize
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, len(part.counts)),
                     pa.Array.from_buffers(pa.large_binary(), len(part.counts), [None, pa.py_buffer(at), pa.py_buffer(ids)]).cast(pa.binary())],
                    ["id", "ids"])

    return docs.mapInArrow(encode, "id long, ids binary")


def _by_frequency(encoded: DataFrame, kind: np.dtype) -> np.ndarray:
    """The ids in the corpus, most frequent first; at most the tokenizer's vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            seen = np.bincount(_ids_of(batch.column(0), kind)[0], minlength=len(total))
            seen[: len(total)] += total
            total = seen
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["id", "n"])

    counts = encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    return np.array([r.id for r in counts.orderBy(F.desc("n"), "id").collect()], np.uint32)


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int, path: str,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every whole text, append ``end_id`` and write the ids under ``path``.

    Files are in ascending order of the documents' ids, within and across
    files. Null and empty texts are the end id alone. Rows without an id have
    no place in that order and are left out; repeated ids each keep their row.
    Each text is encoded once; its ids, not the text, are then put in order.
    """
    spark = docs.sparkSession
    ship_package(spark)
    scratch = Scratch(spark, "token-ids")
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer = f.read()
    kind = _id_type(tokenizer, end_id)
    docs = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long"), text_column)
    encoded = scratch.write(_encode_texts(docs, tokenizer, end_id, kind), "encoded")
    ids = _by_frequency(encoded, kind)
    spark.createDataFrame([(r, int(x)) for r, x in enumerate(ids)], "rank int, id long").write.parquet(f"{path}/ranks")
    rank = np.zeros(int(ids.max(initial=0)) + 1, np.uint32)
    rank[ids] = np.arange(len(ids), dtype=np.uint32)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            values, at = _ids_of(batch.column(1), kind)
            for i, j in slices(at, BLOCK_TOKENS):
                control, data = encode_block(rank[values[at[i] : at[j]]])
                held = int(at[j] - at[i])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard], pa.int32()), pa.array([before]), pa.array([held]),
                     *(pa.ListArray.from_arrays(pa.array([0, j - i], pa.int32()), x) for x in (
                         pa.concat_arrays([batch.column(0).slice(i, j - i)]), pa.array(np.diff(at[i : j + 1])))),
                     pa.array([control]), pa.array([data])],
                    ["shard", "before", "tokens", "documents", "lengths", "control", "data"])
                before += held

    encoded.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(pack, BLOCK).write.parquet(f"{path}/blocks")
    scratch.drop("encoded")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents in files of ``write_token_files``.

    Returns ``doc_id``, ``start`` (tokens of all documents before it) and
    ``ids`` (little-endian unsigned 32-bit integers, the end id included).
    """
    ship_package(spark)
    blocks = spark.read.schema(BLOCK).parquet(f"{path}/blocks")
    # One number per file: where its tokens start.
    totals = {r.shard: r.n for r in blocks.groupBy("shard").agg(F.sum("tokens").alias("n")).collect()}
    starts, total = {}, 0
    for shard in sorted(totals):
        starts[shard], total = total, total + totals[shard]
    ids = np.array([r.id for r in spark.read.parquet(f"{path}/ranks").orderBy("rank").collect()], "<u4")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard, before, n, documents, lengths, control, data = (c[row] for c in batch.columns)
                values = ids[decode_block(control.as_py(), data.as_py(), n.as_py())]
                length = lengths.values.to_numpy()
                offsets = np.concatenate([[0], np.cumsum(length)])
                yield pa.RecordBatch.from_arrays(
                    [documents.values, pa.array(offsets[:-1] + (before.as_py() + starts[shard.as_py()])),
                     pa.Array.from_buffers(pa.large_binary(), len(length), [None, pa.py_buffer(4 * offsets), pa.py_buffer(values)]).cast(pa.binary())],
                    ["doc_id", "start", "ids"])

    return blocks.mapInArrow(decode, "doc_id long, start long, ids binary")
