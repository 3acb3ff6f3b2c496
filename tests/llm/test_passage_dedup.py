"""Removal of repeated passages, held against a search for every string."""

import hashlib
import random

import pytest

from setlist.llm import passage_dedup, recurrence

DOCS = "doc_id long, text string, n_bytes string, block string"  # two names clash with inner ones


def plain(rows, length=50):
    """Expected ``(doc_id, n_bytes, n_removed, n_spans, sha256)`` of each row."""
    last = 1 << 63
    first = {}
    encoded = [(last if d is None else d, (t or "").encode()) for d, t in rows]
    for doc, text in encoded:
        for k in range(len(text) - length + 1):
            first[text[k : k + length]] = min(doc, first.get(text[k : k + length], doc))
    found = []
    for (doc, text), (doc_id, _) in zip(encoded, rows):
        gone = [False] * len(text)
        for k in range(len(text) - length + 1):
            if first[text[k : k + length]] < doc:
                gone[k : k + length] = [True] * length
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = sum(g and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone))
        found.append((doc_id, len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(found, key=str)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with shared passages, near and exact copies, runs of one letter and odd rows."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 9)))
    common = " ".join(word() for _ in range(12))
    found = [None, "", "short", "x" * 49, "x" * 50, "x" * 400, "a\0" * 60, "a\0" * 61 + "\0", common]
    for _ in range(40):
        body = [word() for _ in range(rng.randint(5, 120))]
        body.insert(rng.randrange(len(body)), common)
        found.append(" ".join(body))
        for _ in range(rng.randint(0, 3)):
            copy = list(body)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = word()
            found.append(" ".join(copy))
    rng.shuffle(found)
    return [*enumerate(found), (None, found[5]), (None, found[6]), (7, found[7]), (7, found[8])]


@pytest.mark.parametrize("block,hot", [(8 << 20, 4096), (2000, 4096), (2000, 4)])
def test_removed_bytes_equal_a_search_for_every_string(spark, rows, monkeypatch, block, hot):
    monkeypatch.setattr(passage_dedup, "_BLOCK", block)
    monkeypatch.setattr(passage_dedup, "_HOT", hot)
    docs = spark.createDataFrame([(d, t, "x", "x") for d, t in rows], DOCS)
    got = passage_dedup.remove_repeated(docs).collect()
    assert sorted((tuple(r)[:5] for r in got), key=str) == plain(rows)
    assert all(hashlib.sha256(r["kept"]).hexdigest() == r["kept_sha256"] for r in got)


def test_no_rows(spark):
    assert passage_dedup.remove_repeated(spark.createDataFrame([], DOCS)).count() == 0


def test_merge_yields_order_and_common_prefixes():
    rng = random.Random(1)
    runs = [sorted("".join(rng.choice("ab") for _ in range(rng.randint(0, 9))).encode() for _ in range(rng.randint(0, 30))) for _ in range(11)]
    common = lambda a, b: next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    order, shared = passage_dedup.merge(runs, [[common(a, b) for a, b in zip([b"", *run], run)] for run in runs])
    left = [iter(run) for run in runs]
    merged = [next(left[k]) for k in order]
    assert merged == sorted(sum(runs, []))
    assert shared == [common(a, b) for a, b in zip([b"", *merged], merged)]


def test_frequent_keys_are_never_missed():
    import numpy as np

    keys = np.unique(np.random.default_rng(2).integers(0, 1 << 63, 500, dtype=np.uint64) * np.uint64(2))
    asked = recurrence.ask(keys, np.arange(len(keys)) % 7 + 1, 5, 3, 4)
    assert sum(len(x.as_py()) for x in asked.column("counts")) == len(keys)
    assert sorted(asked.column("range").to_pylist()) == [0, 1, 2, 3, 4]
