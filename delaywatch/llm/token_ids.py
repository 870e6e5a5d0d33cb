"""Token ids of whole texts, encoding each distinct word once per worker.

Byte-pair encoders split a text before they merge, and never across the start
of a run of white space or between a letter and a following full stop or
comma. A text can therefore be cut there and each distinct piece encoded
once; the ids are those of encoding the whole text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa

from delaywatch.llm.words import HashIndex, fold_case, is_space, range_hashes, slices, text_buffers

#: Byte-level vocabularies write each byte as a letter: printable bytes as themselves, the others from U+0100 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_LETTERS = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))}

#: A worker forgets its encoded pieces beyond this number of pieces or ids and starts anew; the ids stay the same.
MAX_PIECES, MAX_IDS = 1_000_000, 8_000_000


@dataclass
class Ids:
    """The ids of documents ``first`` to ``first + len(counts) - 1`` of a batch."""

    first: int
    counts: np.ndarray
    ids: np.ndarray  # uint32, document after document


def _put(array: np.ndarray, at: int, values) -> np.ndarray:
    """The array with ``values`` from ``at`` on, twice as long if it was too short."""
    if at + len(values) > len(array):
        longer = np.zeros(2 * (at + len(values)), array.dtype)
        longer[:at] = array[:at]
        array = longer
    array[at : at + len(values)] = values
    return array


class PieceEncoder:
    """Encodes texts with a tokenizer of the ``tokenizers`` library, given as its JSON.

    ``lower``: the tokenizer puts text in NFC, lower-cases it and drops white
    space, so that pieces which differ only in the case of A-Z have the same
    ids; otherwise it leaves text as it is. A text that holds the string of a
    special token is encoded in one piece and gets that token's id there.
    """

    specials: tuple[bytes, ...] = ()

    def __init__(self, tokenizer_json: str, lower: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.specials = tuple(t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values())
        self.lower = lower
        self._forget()

    def _forget(self) -> None:
        self.index = HashIndex()
        self.start = np.zeros(0, np.int64)
        self.length = np.zeros(0, np.int64)
        self.joins = np.zeros(0, bool)  # ends in white space beyond ASCII, which may merge with what follows
        self.flat = np.zeros(0, np.uint32)
        self.n_ids = 0  # so much of ``flat`` is in use

    def _pieces(self, part: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where pieces start: at white space after a word, and at ASCII punctuation after a-z, A-Z or 0-9."""
        space = is_space(part)
        low = part | np.uint8(32)
        word = (low - np.uint8(97) < 26) | (part - np.uint8(48) < 10)
        mark = (part > 32) & (part < 127) & ~word & (part != 39)
        opens = np.zeros(len(part) + 1, bool)
        opens[1:-1] = space[1:] & ~space[:-1] | mark[1:] & word[:-1]
        opens[at] = True
        return np.flatnonzero(opens[:-1])

    def _learn(self, part: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        new, where = np.unique(hashes, return_index=True)
        if self.index.size + len(new) > MAX_PIECES or self.n_ids > MAX_IDS:
            self._forget()
        data = part.tobytes()
        words = [data[a:b].decode("utf-8", "replace") for a, b in zip(starts[where].tolist(), ends[where].tolist())]
        ids = self._encode_words(words)
        length = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter((x for some in ids for x in some), np.uint32, int(length.sum()))
        known = self.index.size
        self.start = _put(self.start, known, self.n_ids + np.cumsum(length) - length)
        self.length = _put(self.length, known, length)
        self.joins = _put(self.joins, known, [not self.lower and w[-1].isspace() and not w[-1].isascii() for w in words])
        self.flat = _put(self.flat, self.n_ids, flat)
        self.n_ids += len(flat)
        self.index.add(new)

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        """The ids of each piece. A plain word is one unit of the tokenizer's pre-tokenizer, so its merges alone are run."""
        merge, ids, rest = self.tokenizer.model.tokenize, [None] * len(words), []
        for k, word in enumerate(words):
            letters = word[word[:1] == " " :]
            if self.lower:  # such tokenizers also drop white space
                word = letters
            if letters.isalpha() and (not self.lower or word == word.lower() and is_normalized("NFC", word)):
                ids[k] = [t.id for t in merge(word.encode().decode("latin-1").translate(_BYTE_LETTERS))]
            else:
                rest.append(k)
        for k, e in zip(rest, self.tokenizer.encode_batch_fast([words[k] for k in rest], add_special_tokens=False)):
            ids[k] = e.ids
        return ids

    def _hold_specials(self, folded: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Which documents hold the string of a special token, in upper or lower case."""
        data, held = folded.tobytes() if self.specials else b"", np.zeros(len(at) - 1, bool)
        for token in self.specials:
            found = data.find(token)
            while found >= 0:
                k = int(np.searchsorted(at, found, "right")) - 1
                held[k] = True
                found = data.find(token, int(at[k + 1]))
        return held

    def encode(self, texts: pa.Array) -> Iterator[Ids]:
        """The ids of every whole text, some documents at a time; a null text has none."""
        data, offsets = text_buffers(texts)
        for i, j in slices(offsets):
            part, at = data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
            starts = self._pieces(part, at)
            ends = np.append(starts[1:], len(part))
            folded = fold_case(part)
            hashes = range_hashes(folded if self.lower else part, starts, ends)
            entry = self.index.find(hashes)
            if len(new := np.flatnonzero(entry < 0)):
                self._learn(part, hashes[new], starts[new], ends[new])
                entry = self.index.find(hashes)
                if len(new := np.flatnonzero(entry < 0)):  # it has forgotten the others
                    self._learn(part, hashes[new], starts[new], ends[new])
                    entry = self.index.find(hashes)
            length = self.length[entry]
            sums = np.concatenate([[0], np.cumsum(length)])
            ids = self.flat[np.repeat(self.start[entry] - sums[:-1], length) + np.arange(sums[-1])]
            of = np.searchsorted(starts, at)
            counts = np.diff(sums[of])
            whole = np.diff(np.concatenate([[0], np.cumsum(self.joins[entry])])[of]) > 0
            whole |= self._hold_specials(folded, at)
            yield self._whole(i, part, at, ids, counts, whole) if whole.any() else Ids(i, counts, ids)

    def _whole(self, first: int, part: np.ndarray, at: np.ndarray, ids: np.ndarray, counts: np.ndarray, again: np.ndarray) -> Ids:
        """Encode the documents marked in ``again`` in one piece."""
        split = np.split(ids, np.cumsum(counts)[:-1])
        for k in np.flatnonzero(again):
            text = part[at[k] : at[k + 1]].tobytes().decode("utf-8", "replace")
            split[k] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        return Ids(first, np.array([len(x) for x in split], np.int64), np.concatenate(split))


_encoders: dict[tuple[int, bool], PieceEncoder] = {}


def worker_encoder(tokenizer_json: str, lower: bool) -> PieceEncoder:
    """The encoder of this Python worker, kept from task to task."""
    key = (hash(tokenizer_json), lower)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = PieceEncoder(tokenizer_json, lower)
    return _encoders[key]
