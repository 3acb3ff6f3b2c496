"""Collocations, held against counting every phrase."""

import random
import re
from collections import Counter

import pytest

from setlist.llm import collocations


def plain(rows, least=10, most=2000):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", *words[k : k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1))
    found = {}
    for (lang, *words), a in counts.items():
        if len(words) < 2 or a < least:
            continue
        longer = [n for (other, *w), n in counts.items() if other == lang and len(w) == 3 and len(words) == 2 and n >= least and words in (w[:2], w[1:])]
        if any(100 * n >= 50 * a for n in longer):
            continue
        parts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
        score, _, l, r = min((10**6 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(parts))
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return sorted((lang, rank, p.decode(), -a, l, r, totals[lang], -s) for lang, rows in found.items() for rank, (s, a, p, l, r) in enumerate(sorted(rows)[:most], 1))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts over few words, with fixed phrases, copies, odd spacing and odd rows."""
    rng = random.Random(4)
    words = ["New", "york", "Times", "Été", "\x0bx", "日本", "a", "a", *(f"w{n}" for n in range(25))]
    def text():
        out = []
        for _ in range(rng.randint(1, 120)):
            out.append("new York  times" if rng.random() < 0.05 else rng.choice(words))
            out.append(rng.choice([" ", " ", " ", "\t", ", ", ".", "\r\n"]))
        return "".join(out)
    found = [(text(), rng.choice(["en", "en", None, "und", "fr"])) for _ in range(120)]
    return found + found[:30] + [(None, "en"), ("", None), (" . ", "xx"), ("a " * 3000, "zz"), ("once only", "rare")]


@pytest.mark.parametrize("block,most", [(12 << 20, 2000), (3000, 7)])
def test_phrases_equal_counting_everything(spark, rows, monkeypatch, block, most):
    monkeypatch.setattr(collocations, "_BLOCK", block)
    docs = spark.createDataFrame([(t, g, 1, "x") for t, g in rows], "text string, lang string, n int, phrase string").repartition(3)
    assert sorted(tuple(r) for r in collocations.collocations(docs, most=most).collect()) == plain(rows, most=most)


def test_no_rows(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
