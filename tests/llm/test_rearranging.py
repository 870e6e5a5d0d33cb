"""Fill-in-middle, source mixing and the prefix trie, each against a plain version on small, odd rows."""

import hashlib
import math
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from delaywatch.llm.fill_in_middle import fill_in_middle, restored_text
from delaywatch.llm.mixing import mix_sources, mixed_texts, source_targets
from delaywatch.llm.prefix_trie import build_trie, ending_digests
from delaywatch.llm.rank_index import RankIndex

SPACE = r"\x20\x09-\x0D"
UNITS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
LONG = " ".join(f"wörd{i}" * (i % 7 + 1) for i in range(20_000)) + " \n"
TEXTS = [None, "", "  \n", "a", " a", "a ", "one two  three\n\n", "é ö \U0001f600 x", "has <S> inside", "<", "< <P <", LONG]


@pytest.mark.parametrize("steps", [[], [5], [1] * 1000, [0, 10**9, 1, 1, 10**9], list(np.random.default_rng(1).integers(1, 30, 5000)),
                                   [3] * 300 + [5000] * 300 + [3] * 300, list(np.random.default_rng(2).integers(1, 4000, 3000))])
def test_rank_index_gives_exact_offsets(steps):
    offsets = np.concatenate([[0], np.cumsum(np.array(steps, np.int64))])
    index = RankIndex.fit(offsets)
    assert index.offsets(np.arange(len(offsets))).tolist() == offsets.tolist()
    assert index.residuals.dtype == np.int8
    if steps == [1] * 1000:
        assert len(index.first) == 1


def plain_cut(doc_id, text):
    """n, form, prefix length, middle length and output by regular expression and slices."""
    text, digest = text or "", hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    units = UNITS.findall(text)
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 80:
        return n, "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return n, "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_fill_in_middle_matches_slices_and_restores_the_text(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "kept") for i in range(240)] + [(7, "twice here", "kept")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, units string").repartition(3)
    found = fill_in_middle(docs).withColumn("back", restored_text(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(rows) and {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == plain_cut(r.doc_id, r.text)
        assert r.back == (r.text or "") and r.units == "kept"


def test_fill_in_middle_of_no_rows_and_without_id(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    row = fill_in_middle(spark.createDataFrame([(None, "a b c")], "doc_id long, text string")).first()
    assert row.n == 3 and row.form in ("plain", "psm", "spm")


def shared_until_none_is_above(sizes, weights, limit=3):
    """Targets by repeated sharing, as a person would do it."""
    targets, left, open_ = dict.fromkeys(sizes, 0.0), sum(sizes.values()), {s for s in sizes if weights[s] > 0}
    while open_:
        unit = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if unit * weights[s] >= limit * sizes[s]}
        for s in full or open_:
            targets[s] = limit * sizes[s] if full else unit * weights[s]
        if not full:
            break
        left -= sum(targets[s] for s in full)
        open_ -= full
    return targets


def test_targets_match_repeated_sharing(spark):
    random = np.random.default_rng(5)
    for n in (1, 2, 7, 20):
        sizes = {f"s{i}": int(x) for i, x in enumerate(random.integers(0, 10 ** random.integers(1, 6, n)))}
        weights = {s: float(random.integers(0, 6)) for s in sizes}
        rows = spark.createDataFrame([(s, sizes[s], weights[s]) for s in sizes], "source string, source_size long, weight double")
        found = {r.source: r.target for r in source_targets(rows).collect()}
        expected = shared_until_none_is_above(sizes, weights)
        assert all(math.isclose(found[s], expected[s], rel_tol=1e-9, abs_tol=1e-6) for s in sizes)


def test_mix_takes_the_targets(spark):
    random = np.random.default_rng(6)
    rows = [(i, " ".join(["w"] * int(random.integers(0, 90))), f"s{min(i % 9, 3)}" if i % 9 else None, 1.0 + i % 2) for i in range(900)]
    rows += [(1000, None, "s1", 1.0), (1001, "", None, 1.0), (1002, "long " * 5000, "s2", None), (1003, "x", "only", float("nan")), (1004, None, "empty", 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, weight double").repartition(4)
    mixed = mix_sources(docs, [5, 2, 1], quality=F.col("weight")).collect()
    assert len(mixed) == len(rows)
    by_source = defaultdict(list)
    for r in mixed:
        assert r.size == len((r.text or "").split()) and 0 <= r.taken <= 3 * r.size
        by_source[r.source].append(r)
    names = sorted(by_source, key=lambda s: (s is None, s))
    sizes = {s: sum(r.size for r in by_source[s]) for s in names}
    expected = shared_until_none_is_above(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)})
    for s in names:
        assert {r.source_size for r in by_source[s]} == {sizes[s]}
        assert all(math.isclose(r.target, expected[s], abs_tol=1e-6) for r in by_source[s])
        assert sum(r.taken for r in by_source[s]) == round(expected[s])
        parts = [r.taken % r.size for r in by_source[s] if r.size and r.taken % r.size]
        assert len(parts) <= 1, "only the last document of a source is cut"
    assert sorted(map(str, mix_sources(docs.repartition(2), [5, 2, 1], quality=F.col("weight")).collect())) == sorted(map(str, mixed))


def test_better_documents_are_likelier_to_be_sampled(spark):
    docs = spark.createDataFrame([(i, "a b", "big" if i < 2000 else "small", 9.0 if i % 2 else 1.0) for i in range(2400)],
                                 "doc_id long, text string, source string, q double")
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0)], "source string, weight double")
    taken = {r.good: r.n for r in mix_sources(docs, weights, quality=F.col("q")).where("source = 'big'")
             .groupBy((F.col("q") > 1).alias("good")).agg(F.sum("taken").alias("n")).collect()}
    assert taken[True] > 1.15 * taken[False]


def test_texts_of_a_mix_have_the_words_taken(spark):
    docs = spark.createDataFrame([(1, " a b\tc \n", "s"), (2, "d e", "t"), (3, "f  g h i j k l m n o p", "t"), (4, None, "t")], "doc_id long, text string, source string")
    mixed = mix_sources(docs, [5, 1])
    texts = defaultdict(list)
    for r in sorted(mixed_texts(mixed).collect(), key=lambda r: r.copy):
        texts[r.doc_id].append(r.text)
    for r in mixed.collect():
        assert sum(len(t.split()) for t in texts[r.doc_id]) == r.taken
        assert all((r.text or "").startswith(t) for t in texts[r.doc_id])


def test_rows_of_one_id_share_what_is_left(spark):
    docs = spark.createDataFrame([(1, "a b c d", "s")] * 50 + [(2, "x " * 800, "t")], "doc_id long, text string, source string")
    mixed = mix_sources(docs, [1, 3]).where("source = 's'").collect()
    assert len({r.taken for r in mixed}) == 1 and abs(sum(r.taken for r in mixed) - mixed[0].target) <= 50


def test_mix_of_no_rows(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string"), [1]).count() == 0


def plain_trie(conversations):
    """Nodes by dictionaries of whole prefixes; ``conversations`` maps ids to lists of (role, text)."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for p in members:
        if p:
            children[p[:-1]].append(p)
    leaves, saved = {}, {}
    for p in sorted(members, key=len, reverse=True):
        leaves[p] = sum(leaves[c] for c in children[p]) or 1
        saved[p] = (len(members[p]) - 1) * (len(p[-1][1]) if p else 0) + sum(saved[c] for c in children[p])
    return {(min(m), len(p), min(members[p[:-1]]) if p else None, len(m), len(children[p]), leaves[p], saved[p],
             ",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(p))) for p, m in members.items()}


def test_trie_matches_dictionaries(spark):
    """Made-up conversations: shared openings, copies, one inside another, long ones that part late, one without a turn."""
    random, talks = np.random.default_rng(7), {}
    for c in range(120):
        start = talks[int(random.integers(0, c))] if c and random.random() < 0.7 else []
        own = [("user" if random.random() < 0.5 else None, "hé" * int(random.integers(0, 3)) or None) for _ in range(random.integers(0, 12))]
        talks[c * 3] = talks[c] = start[: int(random.integers(0, len(start) + 1))] + own
    talks[1000] = [("user", f"t{i}") for i in range(150)]
    talks[1001] = talks[1000][:140] + [("user", "else")] * 9
    talks[-5] = talks[1000]
    rows = [(c, None if i == 0 else i, role, text, "x") for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "of nobody", "x")], "conv_id long, turn long, role string, text string, depth string").repartition(5)
    trie = build_trie(turns, spark.createDataFrame([(c,) for c in talks], "conv_id long"), block_turns=4)
    ids = {(r.x, r.y): r.ends_sha256 for r in ending_digests(trie.endings).collect()}
    expected = plain_trie({c: [(r or "", t or "") for r, t in turns] for c, turns in talks.items()})
    found = [(*r[2:], ids.get((r.x, r.y))) for r in trie.nodes.collect()]
    found = [(r[1], r[0], *r[2:]) for r in found]
    assert len(found) == len(expected)
    assert set(found) == {(*r[:7], hashlib.sha256(r[7].encode()).hexdigest() if r[7] else None) for r in expected}


def test_trie_of_nothing(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert build_trie(none).nodes.count() == 0
    only = build_trie(none, spark.createDataFrame([(4,), (2,), (2,), (None,)], "conv_id long"))
    assert [tuple(r)[2:] for r in only.nodes.collect()] == [(0, 2, None, 2, 0, 1, 0)]


def test_repeated_and_tied_turns_share_prefixes(spark):
    rows = [(1, 1, "u", "a"), (1, 1, "u", "a"), (1, 1, "u", "b"), (2, 1, "u", "b"), (2, 1, "u", "a"), (2, 1, "u", "a")]
    trie = build_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert sorted((r.depth, r.n_convs) for r in trie.nodes.collect()) == [(0, 2), (1, 2), (2, 2), (3, 2)]
