"""Near-duplicate lines against the Jaccard similarity of all pairs."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from delaywatch.llm import banded_pairs
from delaywatch.llm.line_duplicates import HASHES_APART, _bands, _lines_of, _sets_of, drop_duplicate_lines, duplicate_lines
from delaywatch.llm.scratch import Scratch

LETTERS = list("abcdefghijklmnopqrstuvwxyz     ")


def shingles(line):
    return {line[i : i + 4] for i in range(len(line) - 3)}


def components(lines):
    """The smallest line number reachable through pairs of similarity 0.8, for all pairs."""
    sets, group = [shingles(x) for x in lines], list(range(len(lines)))
    links = [(i, j) for i in range(len(lines)) for j in range(i) if 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j])]
    while True:
        before = list(group)
        for i, j in links:
            group[i] = group[j] = min(group[i], group[j])
        if group == before:
            return group, links


def changed(random, line, n):
    """The line with ``n`` letters replaced by others."""
    line = list(line)
    for at in random.integers(1, len(line) - 1, n):
        line[at] = random.choice(LETTERS[:26])
    return "".join(line)


def test_recall_over_all_pairs(spark):
    """Pairs of made-up lines, each a copy of the other with a few letters changed, many near the limit."""
    random, lines = np.random.default_rng(11), []
    for k in range(400):
        line = "a" + "".join(random.choice(LETTERS, 60 + k % 90)) + "z"
        lines += [line, changed(random, line, 1 + k % 5)]
    group, links = components(lines)
    found = duplicate_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).collect()
    kept = {r.doc_id: r.kept_doc for r in found}
    assert len(links) > 150
    assert sum(kept[i] == kept[j] for i, j in links) >= 0.98 * len(links)
    assert all(group[i] == group[k] for i, k in kept.items()), "no line joins one that it does not reach"


@pytest.mark.parametrize("part", [40, 8192])
def test_crowds_of_near_copies(spark, monkeypatch, part):
    """Lines from two templates, so alike that their bands hold crowds; with small parts, bands are cut."""
    monkeypatch.setattr(banded_pairs, "PART", part)
    monkeypatch.setattr(banded_pairs, "TIES", 8)
    random = np.random.default_rng(12)
    base = ["a" + "".join(random.choice(LETTERS, 120)) + "z" for _ in range(2)]
    lines = [changed(random, base[k % 2], 2) for k in range(300)]
    group, _ = components(lines)
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string").withColumn("line", F.lit("a clashing name"))
    kept = {r.doc_id: r.kept_doc for r in duplicate_lines(docs).collect()}
    assert sum(kept[i] == group[i] for i in kept) >= 0.98 * len(lines)


def test_sketches_tell_unlike_lines_apart():
    """Made-up lines of the same few words, which share a quarter of their shingles: hardly a pair is left to compare by text."""
    random = np.random.default_rng(13)
    words = ["".join(random.choice(LETTERS[:26], 6)) for _ in range(150)]
    lines = [" ".join(random.choice(words, 60)) for _ in range(300)]
    text, ends = np.frombuffer("".join(lines).encode(), np.uint8), np.cumsum([len(x) for x in lines])
    _, _, sketch, size = _bands(text, np.append(0, ends[:-1]), ends)
    sketch = np.atleast_2d(sketch).view(np.uint64)
    a, _ = banded_pairs._similar(sketch, size, 64 - HASHES_APART, 0.8, None)
    assert len(a) < 10


def test_large_bands_lose_no_link(spark):
    """A band that comes in several batches: its first and last items are equal, all others unlike."""
    n = 25_000
    sketch = np.random.default_rng(14).integers(-(1 << 63), (1 << 63) - 1, n)
    sketch[n - 5] = sketch[500]
    items = spark.createDataFrame([(7, i, int(x), 10, 1) for i, x in enumerate(sketch)], "band long, id long, sketch long, size int, need int")
    found = banded_pairs.linked_items(items, lambda pairs: pairs, 60, 0.8, Scratch(spark, "large-band")).collect()
    assert {(r.node, r.component) for r in found} == {(500, 500), (n - 5, 500)}


def test_repeated_words_make_no_line_longer(spark):
    """A line has few distinct shingles however often it repeats a word, so lines of unequal length may hold the same."""
    lines = ["na " * 8, "na " * 40, "quite another line of text", "na " * 200]
    found = duplicate_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.kept_doc for r in found} == {0: 0, 1: 0, 2: 2, 3: 0}


def test_lines_of_repeated_words_are_dropped(spark):
    """Documents lose a line that says the same as an earlier one at another length, also among many such lines."""
    texts = [f"{k} is a line of its own, number {k * 7919}\n" + "na " * (8 * 2**(k % 6)) for k in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = {r.doc_id: r.text for r in drop_duplicate_lines(docs).collect()}
    assert [k for k, text in left.items() if "na na" in text] == [0]


def test_sizes_and_shared_shingles_of_odd_texts():
    """Short, empty and multi-byte texts, made up for the test, against plain sets of characters."""
    texts = ["", "a", "", "abc", "abcd", "é\U0001f600ß", "éü\U0001f600abab", "ababababab", "日本語文字列日本語文字列", "x"]
    plain = [{t[i : i + 4] for i in range(len(t) - 3)} for t in texts]
    of = _sets_of(pa.array(texts)) >> np.uint64(44)
    assert np.bincount(of.astype(np.int64), minlength=len(texts)).tolist() == [len(x) for x in plain]
    _, _, first, last, _, part = next(_lines_of(pa.array(["\n".join(texts)])))
    long, bands, sketch, size = _bands(part, first, last)
    assert size.tolist() == [len(x) for x in plain if x]
    assert len(long) == len(bands) == len(sketch[0]) == len(size)
