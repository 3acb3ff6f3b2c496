"""The corpus queries on small made-up tables, held against plain Python."""

import base64
import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from setlist.llm import queries

TEXTS = ["One two two", None, "", "  ", "three ONE", "É é one", "two three", "one two two", "x y z", "one", "two two", "y z"] * 3


def held_out(doc_id, parts):
    return zlib.crc32(str(doc_id).encode()) % parts == 0


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


@pytest.fixture()
def folder(spark, scratch):
    docs = [(k, text, "en", [None, "b", "a"][k % 3], 0, k) for k, text in enumerate(TEXTS)]
    tables = {
        "documents": (docs, "doc_id long, text string, lang string, source string, n_chars long, _id int"),
        "labels": ([(k, 1, k % 2) for k in range(len(TEXTS))], "doc_id long, quality int, toxic int"),
        "embeddings": (
            [(0, [0.5, -0.001]), (50, [1.0, 1.0]), (7, [0.5, 0.0]), (8, [0.5, 0.0]), (9, None), (10, [float("nan"), 1.0]), (11, [None, 1.0])],
            "vec_id long, embedding array<float>",
        ),
        "pages": ([(1, "http://a.org/", "é"), (2, "http://b.org/", "é"), (3, None, None), (4, "http://a.org/\x01", "")], "page_id long, url string, html string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_vectors_are_scaled_and_odd_ones_left_out(spark, folder):
    vectors = {0: (128, -1), 50: (256, 256), 7: (128, 0), 8: (128, 0)}
    expected = set()
    for q in (0, 50):
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), k) for k, v in vectors.items() if k != q)
        expected |= {(q, rank, k, -score) for rank, (score, k) in enumerate(scores, 1)}
    assert {(r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in queries.nearest_vectors(spark, folder).collect()} == expected


def test_every_page_returns_with_its_full_payload(spark, folder):
    digest = lambda html: base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
    got = {tuple(r[c] for c in ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")) for r in queries.archived_pages(spark, folder).collect()}
    assert got == {(1, 2, digest("é"), "revisit", 2), (2, 2, digest("é"), "response", None), (3, 0, digest(""), "revisit", 4), (4, 0, digest(""), "response", None)}


def test_language_model_learns_outside_the_held_out_part(spark, folder):
    counts = Counter(w for k, text in enumerate(TEXTS) if not held_out(k, 10) for w in [*words(text), None])
    total = sum(counts.values())
    rows = queries.language_model_scores(spark, folder).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        own = [*words(TEXTS[r["doc_id"]]), None]
        assert (r["held_out"], r["n_tokens"], r["train_tokens"]) == (held_out(r["doc_id"], 10), len(own), total)
        assert r["n_known"] == sum(counts[w] > 0 for w in own)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own))


def test_toxicity_marks_the_held_out_part(spark, folder):
    rows = queries.toxicity_scores(spark, folder).collect()
    assert {r["doc_id"]: r["held_out"] for r in rows} == {k: held_out(k, 5) for k in range(len(TEXTS))}
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in rows)


def test_mix_takes_whole_documents_twice_at_most(spark, folder):
    rows = queries.mixed_documents(spark, folder).collect()
    sizes = [len(words(text)) for text in TEXTS]
    assert {r["doc_id"]: r["size"] for r in rows} == dict(enumerate(sizes))
    assert all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in rows)
    for source in (None, "a", "b"):
        own = [r for r in rows if r["source"] == source]
        assert {r["source_size"] for r in own} == {sum(r["size"] for r in own)}
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 3
    assert sum({r["source"]: r["target"] for r in rows}.values()) == pytest.approx(1.5 * sum(sizes))
