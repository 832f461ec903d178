"""Benchmark passages in documents against a plain search for every window."""

import hashlib
import random
import re

from shopflow.llm import decontamination as dc

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(docs, items):
    out = []
    for doc_id, text in docs:
        own, hit, found = words(text), set(), set()
        for item_id, item in items:
            its = words(item)
            size = min(10, len(its))
            for s in range(len(its) - size + 1 if its else 0):
                for p in range(len(own) - size + 1):
                    if own[p:p + size] == its[s:s + size]:
                        hit.update(range(p, p + size))
                        found.add(str(item_id))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out.append((doc_id, len(own), len(hit), len(found), digest, bool(hit)))
    return sorted(out)


def make_rows():
    rng = random.Random(5)
    vocabulary = ["the", "of", "a", "Äpfel", "x1", "ñ"] + [f"word{i}" for i in range(60)]
    items = [(i, ", ".join(rng.choices(vocabulary, k=rng.choice([3, 10, 11, 40])))) for i in range(30)]
    items += [(100, ""), (101, None), (102, "the the the the the the the the the the the the"),
              (3, items[4][1]), (103, "!!!")]
    docs = [(0, None), (1, ""), (2, "the " * 30), (3, "?")]
    for i in range(4, 60):
        text = " ".join(rng.choices(vocabulary, k=rng.choice([0, 5, 200])))
        for _ in range(rng.choice([0, 1, 3])):
            its = words(rng.choice(items)[1])
            cut = rng.randrange(len(its) + 1)
            text += " | " + " ".join(its[cut // 2:cut + 10]).upper() + ". " + rng.choice(vocabulary)
        docs.append((i, text))
    return docs, items


def test_matches_brute_force(spark, monkeypatch):
    docs, items = make_rows()
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, n_words string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = brute_force(docs, items)
    assert sorted(map(tuple, dc.contamination(frame, benchmark).collect())) == want
    monkeypatch.setattr(dc, "ITEMS_AT_ONCE", 13)  # several steps give the same result
    assert sorted(map(tuple, dc.contamination(frame, benchmark).collect())) == want


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r)[:4] for r in dc.contamination(docs, none).collect()] == [(1, 3, 0, 0)]
    assert dc.contamination(docs.limit(0), none).collect() == []
