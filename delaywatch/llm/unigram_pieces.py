"""Encodes texts in pieces with log scores by Viterbi, and decodes them.

The pieces are in a double-array trie of bytes. White space is part of the
piece that follows it. A character that no piece covers is written as its
UTF-8 bytes, so that every text is decoded exactly.

Some models only rank their pieces in the order in which they were merged,
which is about that of their frequency. Ranks don't add up to the score of a
word, so such pieces take their log probability from the Zipf-Mandelbrot law.
The ids of a text thus depend on the model alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaywatch.llm.token_ids import PieceEncoder
from delaywatch.session import ship_package

#: Stands for a space in a vocabulary.
MARKER = "▁"

#: A character in bytes scores this much less than the rarest piece.
BYTES_PENALTY = 10.0

#: Added to a piece's rank before its probability is taken as inversely proportional to it.
RANK_SHIFT = 100

#: Distinct words that are encoded side by side.
BLOCK_WORDS = 1 << 14

#: Texts that are copied at once, so that a worker doesn't hold several copies of a whole batch.
SLICE_TEXTS = 512


@dataclass
class Pieces:
    """A vocabulary: each id's bytes (a space for the marker), its log score, and the ids of the 256 byte pieces."""

    pieces: list[bytes]
    scores: np.ndarray
    usable: np.ndarray
    bytes_from: int


def log_scores(scores: np.ndarray) -> np.ndarray:
    """The scores themselves, or the log probabilities that follow from them if they are negative ranks, all whole numbers."""
    if (scores != np.round(scores)).any():
        return scores
    share = 1 / (RANK_SHIFT - scores)
    return np.log(share / share.sum())


def read_pieces(model_path: str) -> Pieces:
    """The pieces of a SentencePiece model with byte fallback.

    Control pieces are never used, nor are pieces in which white space follows
    other characters: a text is encoded word by word.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    n = model.get_piece_size()
    pieces, usable, bytes_from = [], np.zeros(n, bool), -1
    for i in range(n):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            value = int(piece[3:-1], 16)
            bytes_from = i - value
            pieces.append(bytes([value]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            pieces.append(b"")
        else:
            pieces.append(piece.replace(MARKER, " ").encode())
            usable[i] = MARKER not in piece.lstrip(MARKER)
    if bytes_from < 0:
        raise ValueError("the model has no byte pieces")
    return Pieces(pieces, log_scores(np.array([model.get_score(i) for i in range(n)])), usable, bytes_from)


class Trie:
    """A double-array trie: the child of node ``s`` by byte ``c`` is ``base[s] + c`` if ``check`` there is ``s``."""

    def __init__(self, words: dict[bytes, int]):
        children: dict[bytes, list[int]] = {b"": []}
        for word in sorted(words):
            for k in range(len(word)):
                if word[: k + 1] not in children:
                    children[word[: k + 1]] = []
                    children[word[:k]].append(word[k])
        # Nodes with several children take fresh places one after the other; single children fill the gaps between.
        spans = sum(c[-1] - c[0] + 1 for c in children.values() if len(c) > 1)
        size = spans + len(children) + 1024
        self.base, self.check, self.value = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
        check, top, gap = [-1] * size, 257, 257
        node, queue = {b"": 0}, [b""]
        for prefix in queue:
            here, following = node.pop(prefix), children[prefix]
            self.value[here] = words.get(prefix, -1)
            if not following:
                continue
            if len(following) > 1:
                base = top - following[0]
                top = base + following[-1] + 1
            else:
                while check[gap] >= 0:
                    gap += 1
                base, top = gap - following[0], max(top, gap + 1)
            self.base[here] = base
            for c in following:
                check[base + c] = here
                node[prefix + bytes([c])] = base + c
                queue.append(prefix + bytes([c]))
        self.check[:] = check


def best_pieces(words: list[bytes], trie: Trie, scores: np.ndarray, bytes_from: int) -> list[list[int]]:
    """The pieces of highest total score for each word; of equal scores the one with the longer last piece."""
    lengths = np.array([len(w) for w in words], np.int64)
    starts = np.cumsum(lengths + 1) - lengths - 1  # a place after each word for its end
    data = np.zeros(int((lengths + 1).sum()), np.int64)
    joined = np.frombuffer(b"\0".join(words) + b"\0", np.uint8)
    data[:] = joined
    best, piece = np.full(len(data), -np.inf), np.full(len(data), -1, np.int64)
    back = np.zeros(len(data), np.int64)
    best[starts] = 0
    unknown = scores.min() - BYTES_PENALTY
    width = np.where(data < 0x80, 1, np.where(data < 0xE0, 2, np.where(data < 0xF0, 3, 4)))
    order = np.argsort(-lengths, kind="stable")
    sorted_lengths = -lengths[order]
    for offset in range(int(lengths.max(initial=0))):
        active = order[: np.searchsorted(sorted_lengths, -offset)]
        at = starts[active] + offset
        end = starts[active] + lengths[active]
        open_ = best[at] > -np.inf
        at, end = at[open_], end[open_]
        whole = np.minimum(at + width[at], end)  # the character in bytes
        better = best[at] + unknown > best[whole]
        best[whole[better]], piece[whole[better]], back[whole[better]] = best[at[better]] + unknown, -1, at[better]
        node, here = np.zeros(len(at), np.int64), at
        while len(at):
            child = trie.base[node] + data[here]
            good = (trie.check[child] == node) & (trie.base[node] > 0)
            at, end, here, node = at[good], end[good], here[good] + 1, child[good]
            ids = trie.value[node]
            found = np.flatnonzero(ids >= 0)
            to, total = here[found], best[at[found]] + scores[ids[found]]
            better = total > best[to]
            to, found = to[better], found[better]
            best[to], piece[to], back[to] = total[better], ids[found], at[found]
            more = here < end
            at, end, here, node = at[more], end[more], here[more], node[more]
    out = []
    piece_list, back_list = piece.tolist(), back.tolist()
    for start, length in zip(starts.tolist(), lengths.tolist()):
        ids, at = [], start + length
        while at > start:
            before = back_list[at]
            if piece_list[at] >= 0:
                ids.append(piece_list[at])
            else:
                ids += [bytes_from + int(c) for c in joined[before:at][::-1]]
            at = before
        out.append(ids[::-1])
    return out


class UnigramEncoder(PieceEncoder):
    """Encodes each distinct word, with the white space before it, once per worker."""

    def __init__(self, pieces: Pieces):
        self.lower, self.pieces = False, pieces
        self.trie = Trie({p: i for i, p in enumerate(pieces.pieces) if pieces.usable[i]})
        self._forget()

    def _pieces(self, part: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where words start, each with the white space before it."""
        opens = np.zeros(len(part) + 1, bool)
        opens[1:-1] = (part[1:] == 32) & (part[:-1] != 32)
        opens[at] = True
        return np.flatnonzero(opens[:-1])

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        """The pieces of each word; a few words at a time, as the work arrays take many times their bytes."""
        data, out = [w.encode() for w in words], []
        for first in range(0, len(data), BLOCK_WORDS):
            out += best_pieces(data[first : first + BLOCK_WORDS], self.trie, self.pieces.scores, self.pieces.bytes_from)
        return out


_encoder: list[UnigramEncoder] = []


def _worker_encoder(pieces: Pieces) -> UnigramEncoder:
    """The encoder of this Python worker, kept from task to task."""
    if not _encoder or _encoder[0].pieces.pieces != pieces.pieces or not np.array_equal(_encoder[0].pieces.scores, pieces.scores):
        _encoder[:] = [UnigramEncoder(pieces)]
    return _encoder[0]


def _spaced(column: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """The texts with a space before each that is not empty, SLICE_TEXTS at a time, and the first one's place; a null is an empty text."""
    for first in range(0, len(column), SLICE_TEXTS):
        texts = pc.fill_null(column.slice(first, SLICE_TEXTS), "").cast(pa.large_string())
        yield first, pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(pa.scalar("", pa.large_string()), texts, pa.scalar(" ", pa.large_string())))


def encode_pieces(docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id column and ``ids``, the pieces of every whole text as little-endian unsigned 32-bit integers.

    A text is encoded with a space before it. Null and empty texts have no ids.
    A text's ids do not depend on the other texts.
    """
    ship_package(docs.sparkSession)
    pieces = read_pieces(model_path)
    docs = docs.select(id_column, text_column)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _worker_encoder(pieces)
        for batch in batches:
            for first, texts in _spaced(batch.column(1)):
                for part in encoder.encode(texts):
                    ends = 4 * np.cumsum(np.append(0, part.counts))
                    ids = pa.Array.from_buffers(pa.large_binary(), len(part.counts), [None, pa.py_buffer(ends), pa.py_buffer(part.ids)])
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(first + part.first, len(ids)), ids.cast(pa.binary())], [id_column, "ids"])

    return docs.mapInArrow(encode, f"`{id_column}` {docs.schema[0].dataType.simpleString()}, ids binary")


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """All columns of ``encoded`` with ``text``, the text that its ``ids`` stand for; null ids are an empty text."""
    ship_package(encoded.sparkSession)
    pieces = read_pieces(model_path).pieces
    length = np.array([len(p) for p in pieces], np.int64)
    start, data = np.cumsum(length) - length, np.frombuffer(b"".join(pieces), np.uint8)
    encoded = encoded.select(*[c for c in encoded.columns if c != "text"])
    at = encoded.columns.index("ids")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for ids in batch.column(at):
                ids = np.frombuffer(ids.as_py() or b"", "<u4")
                ends = np.cumsum(length[ids])
                places = np.repeat(start[ids] - ends + length[ids], length[ids]) + np.arange(ends[-1] if len(ends) else 0)
                texts.append(data[places].tobytes()[1:].decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    return encoded.mapInArrow(decode, encoded.withColumn("text", F.lit("")).schema)
