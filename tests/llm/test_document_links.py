"""Near-duplicate documents against the Jaccard similarity of all pairs."""

import numpy as np
import pytest

from delaywatch.llm.shingle_join import near_duplicate_documents
from delaywatch.llm.sieve import rows_with_ids


def grams(text, n):
    words = text.lower().split()
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if len(words) >= n else ({tuple(words)} if words else set())


def all_pairs(texts, n, percent):
    sets, group = [grams(t, n) for t in texts], list(range(len(texts)))
    links = [(i, j) for i in range(len(texts)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    while True:
        before = list(group)
        for i, j in links:
            group[i] = group[j] = min(group[i], group[j])
        if group == before:
            return group, links


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80)])
def test_matches_all_pairs(spark, n, percent):
    """Made-up documents: near copies around the limit, a crowd from one template, a passage that all share, short and repeated ones."""
    random = np.random.default_rng(n)
    shared, template = [f"s{i}" for i in range(40)], [f"t{i}" for i in range(300)]
    texts = ["", "one", "One", "two words", "two  words", "two words more"]
    for k in range(150):
        words = [f"w{x}" for x in random.integers(0, 5000, 40 + 3 * k)]
        copy = list(words)
        for at in random.integers(0, len(words), 1 + k % 4 * len(words) // 100):
            copy[at] = "changed"
        texts += [" ".join(shared + words), " ".join(shared + copy)]
    for k in range(120):
        words = list(template)
        for at in random.integers(0, 300, k % 9):
            words[at] = f"x{k}"
        texts.append(" ".join(words))
    expected, links = all_pairs(texts, n, percent)
    docs = spark.createDataFrame([*enumerate(texts), (3, texts[3])], "doc_id long, text string").repartition(5)
    found = near_duplicate_documents(docs, n=n, least_percent=percent).collect()
    assert len(found) == len(texts) + 1 and len(links) > 1000
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(expected))
    assert all(r.n_shingles == len(grams(texts[r.doc_id], n)) for r in found)


def test_rows_are_selected_by_id(spark):
    rows = spark.createDataFrame([(i % 500 - 100, f"row {i}") for i in range(1000)] + [(None, "no id")], "id long, text string")
    ids = spark.createDataFrame([(i,) for i in [*range(-100, 400, 7), 3, 3, 5000]], "id long")
    found = sorted(r.text for r in rows_with_ids(rows, ids, "id").collect())
    wanted = {*range(-100, 400, 7), 3}
    assert found == sorted(f"row {i}" for i in range(1000) if i % 500 - 100 in wanted)
