"""Phrase mining against counting every phrase of every text."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from shopflow.llm import phrases


def plain_collocations(rows, reported):
    counts, n, out = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    for lang, f in counts.items():
        found = {g: a for g, a in f.items() if len(g) > 1 and a >= 30}
        best = []
        for g, a in found.items():
            inside = any(len(h) > len(g) and 100 * b >= 80 * a and any(h[i:i + len(g)] == g for i in range(len(h)))
                         for h, b in found.items())
            if not inside:
                score, k = min((2000000 * a // (f[g[:k]] + f[g[k:]]), k) for k in range(1, len(g)))
                best.append((-score, -a, " ".join(g).encode(), f[g[:k]], f[g[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(best)[:reported], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return sorted(out)


def make_rows():
    rng = random.Random(7)
    words = ["of", "the", "The", "new", "york", "times", "é", "日本", "x\x1c", "a", "rare%d", "in spite of", "in spite of the"]
    gaps = [" "] * 12 + ["  ", "\t", ", ", ".", "\n", " ! ", "\r\n"]
    rows = [(None, "en"), ("", None), (" \t ", "en"), ("...", "xx"), ("one two " * 20000, "long")]
    for i in range(300):
        text = "".join(rng.choice(words).replace("%d", str(i)) + rng.choice(gaps) for _ in range(rng.choice([3, 60])))
        rows.append((text, rng.choice(["en", "en", "de", None, "und"])))
    return rows + rows[40:80]


@pytest.mark.parametrize("id_bits", [phrases.ID_BITS, (26, 27, 64)])
def test_collocations_match_counting_all_phrases(spark, monkeypatch, id_bits):
    monkeypatch.setattr(phrases, "ID_BITS", id_bits)
    monkeypatch.setattr(phrases, "RANGE_ENTRIES", 3000)
    rows = make_rows()
    docs = spark.createDataFrame([(t, lang, 1, "b") for t, lang in rows], "text string, lang string, n long, gram string")
    got = phrases.collocations(docs.repartition(4), 12)
    assert sorted(map(tuple, got.collect())) == plain_collocations(rows, 12)


def test_empty_table_has_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).collect() == []


@pytest.mark.parametrize("n", [0, 1, 2, 1000])
@pytest.mark.parametrize("bits", [26, 40, 64])
def test_filters_give_back_their_rows_and_counts(n, bits):
    rng = np.random.default_rng(n + bits)
    grams = rng.integers(0, 2 ** bits, (n, 3), np.uint64)
    spread = phrases.permuted(grams, bits)
    assert (phrases.permuted(spread, bits, back=True) == grams).all()
    rows, counts = phrases.merge_filters([(spread, rng.integers(1, 600, n)), (spread[:n // 2], np.ones(n // 2, np.int64))])
    again = phrases.read_filter(phrases.write_filter(rows, counts, bits), bits)
    assert (again[0] == rows).all() and (again[1] == counts).all() and len(rows) == n
