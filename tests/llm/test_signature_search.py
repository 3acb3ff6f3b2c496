"""Ranked search, held against scoring every document for every item."""

import random
import re
from collections import Counter
from math import floor, log

import pytest

from setlist.llm import signature_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain(documents, items, k=10):
    counts = [(doc_id, Counter(plain_terms(text))) for doc_id, text in documents]
    counts = [(d, c, sum(c.values())) for d, c in counts if c]
    total, found = sum(n for *_, n in counts), []
    for item_id, text in set(items):
        scores = []
        asked = Counter(plain_terms(text))
        weight = {t: floor(1000 * log((2 * len(counts) + 2) / (2 * sum(t in c for _, c, _ in counts) + 1))) for t in asked}
        for doc_id, c, n in counts:
            m = 100 - 75 + 75 * n * len(counts) // total
            score = sum(q * weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, q in asked.items())
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        found += [(item_id, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts over few words, some very long, with copies, ties and odd rows."""
    rng = random.Random(9)
    words = ["Été", "a1", "B", "naïve", "日本", "x_y", "o'clock", *(rng.choice("abcde") * rng.randint(1, 4) + str(n % 7) for n in range(60))]
    text = lambda most: " ".join(words[int(len(words) * rng.random() ** 2)] for _ in range(rng.randint(1, most)))
    documents = [None, "", " ..", "B", "b b B", *(text(60) for _ in range(150)), *(text(4000) for _ in range(3))]
    documents += documents[5:25] * 2
    return [*enumerate(documents), (None, documents[7]), (3, "B")], [(n, text(12)) for n in range(20)] + [(20, None), (21, ""), (22, "unheard-of"), (23, "b"), (23, "b")]


def test_ranks_equal_scoring_everything(spark, rows, monkeypatch):
    documents, items = rows
    docs = spark.createDataFrame([(d, t, "x", 1) for d, t in documents], "doc_id long, text string, score string, rank int").repartition(3)
    asked = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, doc_id string")
    assert sorted(tuple(r) for r in signature_search.search(docs, asked).collect()) == plain(documents, items)
    monkeypatch.setattr(signature_search, "_ITEM_BYTES", 300)  # several passes
    assert sorted(tuple(r) for r in signature_search.search(docs, asked, 3).collect()) == plain(documents, items, 3)


def test_no_rows(spark, rows):
    docs = spark.createDataFrame(rows[0], "doc_id long, text string")
    asked = spark.createDataFrame(rows[1], "item_id long, text string")
    assert signature_search.search(docs.limit(0), asked).count() == 0
    assert signature_search.search(docs, asked.limit(0)).count() == 0
