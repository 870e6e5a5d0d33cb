"""Language of every word of a text by a linear-chain conditional random field.

A word's features are itself, its affixes and its inner n-grams; learned
transitions make neighbours prefer one language. The probabilities of all
labels follow by forward-backward, so that text which switches languages is
labelled word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaywatch.llm.words import HashIndex, Words, mix, words_of
from delaywatch.session import ship_package

#: Labelled documents that the model is fitted on at most, chosen by a hash of their ids.
TRAIN_DOCS = 600

#: Hashed features, passes over the sample, and words of a chain; a longer text is several chains.
FEATURES, PASSES, CHAIN = 1 << 17, 30, 100

#: Words whose scores a worker remembers.
MAX_WORDS = 2_000_000


def word_features(words: Words, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of some words, one after the other, and where each word's begin.

    Features are the word and its runs of two and three bytes, with a space at
    either end: those at the ends are its affixes.
    """
    size = words.ends[which] - words.starts[which]
    ends = np.cumsum(size + 4)
    text = np.full(int(ends[-1]) if len(ends) else 0, 32, np.uint64)
    place = np.arange(int(size.sum()))
    text[place + np.repeat(ends - size - 3 - (np.cumsum(size) - size), size)] = words.data[
        place + np.repeat(words.starts[which] - (np.cumsum(size) - size), size)]
    pairs = text << np.uint64(8) | np.append(text[1:], np.uint64(32))
    runs = pairs << np.uint64(8) | np.append(text[2:], np.uint64([32, 32])[: min(2, len(text))])
    first = ends - size - 4
    out = np.stack([mix(pairs), mix(runs + np.uint64(1 << 32))], axis=1)
    out[ends - 1, 0] = words.hashes[which]  # each word's last place holds the word itself
    return (out.ravel() % np.uint64(FEATURES)).astype(np.int64), 2 * first


def marginals(scores: np.ndarray, counts: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The probability of each label for each word, and the expected number of each transition.

    ``scores``: words by labels; ``counts``: words of each document;
    ``moves``: scores of transitions.
    """
    ends = np.cumsum(counts)
    place = np.arange(len(scores)) - np.repeat(ends - counts, counts)
    starts = np.flatnonzero(place % CHAIN == 0)
    sizes = np.diff(np.append(starts, len(scores)))
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    active = [starts[: np.searchsorted(-sizes, -t)] + t for t in range(int(sizes.max(initial=0)))]
    emit, move = np.exp(scores - scores.max(axis=1, keepdims=True)), np.exp(moves)
    ahead, behind = emit.copy(), np.ones_like(emit)
    for t, at in enumerate(active):
        if t:
            ahead[at] *= ahead[at - 1] @ move
        ahead[at] /= ahead[at].sum(axis=1, keepdims=True)
    expected = np.zeros_like(move)
    for at in active[:0:-1]:
        onward = emit[at] * behind[at]
        back = onward @ move.T
        pairs = (ahead[at - 1] / (ahead[at - 1] * back).sum(axis=1, keepdims=True)).T @ onward
        expected += pairs * move
        behind[at - 1] = back / back.sum(axis=1, keepdims=True)
    found = ahead * behind
    return found / found.sum(axis=1, keepdims=True), expected


def fit(texts: list[str], labels: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Labels, feature weights and transition scores learned from texts whose words all have the text's label."""
    names = sorted(set(labels))
    answer, features, starts, index, entries, counts, at = [], [], [], HashIndex(), [], [], 0
    for words in words_of(pa.array(texts, pa.string())):
        entry = index.find(words.hashes)
        if (entry < 0).any():
            new, where = np.unique(words.hashes[entry < 0], return_index=True)
            own, first = word_features(words, np.flatnonzero(entry < 0)[where])
            features.append(own)
            starts.append(first + at)
            at += len(own)
            index.add(new)
            entry = index.find(words.hashes)
        entries.append(entry)
        counts.append(words.counts)
        answer.append(np.repeat([names.index(x) for x in labels[words.first : words.first + len(words.counts)]], words.counts))
    weights, moves = np.zeros((FEATURES, len(names))), np.zeros((len(names), len(names)))
    if not index.size:
        return names, weights, moves
    features, starts, entry, counts, answer = (np.concatenate(x) for x in (features, starts, entries, counts, answer))
    lengths = np.diff(np.append(starts, len(features)))
    truth, inner = np.eye(len(names))[answer], np.ones(len(answer), bool)
    ends = np.cumsum(counts)
    inner[(np.arange(len(answer)) - np.repeat(ends - counts, counts)) % CHAIN == 0] = False
    here = np.flatnonzero(inner)
    seen = truth[here - 1].T @ truth[here]
    squares, move_squares = np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)
    for _ in range(PASSES):
        scores = np.add.reduceat(weights[features], starts)[entry]
        found, expected = marginals(scores, counts, moves)
        miss = truth - found
        by_word = np.stack([np.bincount(entry, miss[:, k], len(starts)) for k in range(len(names))], axis=1)
        by_word = np.repeat(by_word, lengths, axis=0)
        step = np.stack([np.bincount(features, by_word[:, k], FEATURES) for k in range(len(names))], axis=1) / len(entry) - 1e-7 * weights
        squares += step**2
        weights += 0.2 * step / np.sqrt(squares)
        step = (seen - expected) / len(entry) - 1e-3 * moves
        move_squares += step**2
        moves += 0.1 * step / np.sqrt(move_squares)
    return names, weights, moves


def label_languages(docs: DataFrame, labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "lang") -> DataFrame:
    """The language of every whole text of ``docs``, learned from ``labelled``.

    Returns the id column, ``lang_pred`` (the label with the largest share of
    the text's words, by their probabilities), ``score`` (that share) and
    ``shares`` (of every label). A text that is null or has no letters is
    ``und`` with score 0. At most TRAIN_DOCS labelled documents are used to
    learn; only text counts for a prediction.
    """
    ship_package(docs.sparkSession)
    labelled = labelled.where(F.col(label_column).isNotNull() & F.col(text_column).isNotNull())
    # Ids are ranked without their texts, so that only the chosen texts reach the driver.
    chosen = labelled.select(id_column).orderBy(F.xxhash64(id_column), id_column).limit(TRAIN_DOCS)
    rows = labelled.join(F.broadcast(chosen), id_column, "left_semi").select(text_column, label_column).collect()
    names, weights, moves = fit([r[0] for r in rows], [r[1] for r in rows])
    weights = weights.astype(np.float32)
    docs = docs.select(id_column, text_column)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, known = HashIndex(), np.zeros((1 << 16, len(names)), np.float32)
        for batch in batches:
            chosen, score, shares = [], [], []
            for words in words_of(batch.column(1)):
                if index.size > MAX_WORDS:
                    index = HashIndex()
                entry = index.find(words.hashes)
                if (entry < 0).any():
                    new, where = np.unique(words.hashes[entry < 0], return_index=True)
                    features, starts = word_features(words, np.flatnonzero(entry < 0)[where])
                    while index.size + len(new) > len(known):
                        known = np.append(known, np.zeros_like(known), axis=0)
                    known[index.size : index.size + len(new)] = np.add.reduceat(weights[features], starts)
                    index.add(new)
                    entry = index.find(words.hashes)
                found, _ = marginals(known[entry].astype(np.float64), words.counts, moves)
                sums = np.concatenate([np.zeros((1, len(names))), np.cumsum(found, axis=0)])
                ends = np.cumsum(words.counts)
                mean = (sums[ends] - sums[ends - words.counts]) / np.maximum(words.counts, 1)[:, None]
                for k, share in enumerate(mean.tolist()):
                    text = batch.column(1)[words.first + k].as_py() or ""
                    if names and any(map(str.isalpha, text)):
                        best = max(range(len(names)), key=share.__getitem__)
                        chosen.append(names[best])
                        score.append(min(1.0, max(0.0, share[best])))
                    else:
                        chosen.append("und")
                        score.append(0.0)
                    shares.append(list(zip(names, share)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(chosen, pa.string()), pa.array(score, pa.float64()),
                                              pa.array(shares, pa.map_(pa.string(), pa.float64()))], [id_column, "lang_pred", "score", "shares"])

    kind = docs.schema[0].dataType.simpleString()
    return docs.mapInArrow(label, f"`{id_column}` {kind}, lang_pred string, score double, shares map<string,double>")
