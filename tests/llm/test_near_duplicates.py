"""Near-duplicate groups against a brute-force comparison of all pairs."""

import random
import re

import numpy as np
import pyarrow as pa

from shopflow.llm import near_duplicates as nd

SCHEMA = "doc_id long, text string, component_id string"  # the last name clashes on purpose


def shingles(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))


def brute_force(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    root = list(range(len(sets)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for x in range(len(sets)):
        for y in range(x):
            a, b = sets[x][1], sets[y][1]
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                root[find(x)] = find(y)
    least = {}
    for x, (i, _) in enumerate(sets):
        least[find(x)] = min(i, least.get(find(x), i))
    return sorted((i, len(s), least[find(x)], least[find(x)] == i) for x, (i, s) in enumerate(sets))


def corpus():
    rng = random.Random(3)
    vocabulary = [f"w{i}é" for i in range(3000)]
    texts = [None, "", "  \n ", "One", "one", "one two three four", "ONE two\tthree  four", "x" * 50000]
    for _ in range(40):
        base = rng.choices(vocabulary, k=rng.choice([3, 8, 60, 300]))
        texts.append(" ".join(base))
        for _ in range(rng.choice([0, 1, 2, 30])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    return [(i * 3, t) for i, t in enumerate(texts)]


def test_groups_match_brute_force(spark):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA).repartition(5)
    want = brute_force(rows)
    assert sorted(map(tuple, nd.near_duplicates(docs).collect())) == want


def test_many_edits_of_one_text(spark):
    """Copies share most bands; some are linked with the original, some with each other, some with none."""
    rng = random.Random(5)
    base = [f"w{i}" for i in range(150)]
    texts = [base]
    for _ in range(240):
        copy = list(rng.choice(texts))
        for _ in range(rng.choice([1, 2, 5, 9])):
            copy[rng.randrange(len(copy))] = f"v{rng.randrange(10**6)}"
        texts.append(copy)
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA).repartition(5)
    assert sorted(map(tuple, nd.near_duplicates(docs).collect())) == brute_force(rows)


def test_repeated_and_missing_ids_and_empty_input(spark):
    docs = spark.createDataFrame(
        [(5, "a b c d e f", ""), (5, "a b c d e f", ""), (None, "a b c d e f", ""), (None, None, "")], SCHEMA)
    got = sorted(map(str, map(tuple, nd.near_duplicates(docs).collect())))
    assert got == ["(5, 2, 5, True)", "(5, 2, 5, True)", "(None, 0, None, True)", "(None, 2, 5, False)"]
    assert nd.near_duplicates(docs.limit(0)).collect() == []


def test_sketches_fill_every_bin_and_estimate_similarity():
    rng = np.random.default_rng(1)
    x = rng.integers(0, 2**63, 3000).astype(np.uint64)
    sets = [x[:1], x[:2000], x[500:2500]]
    starts = np.cumsum([0, *map(len, sets)])
    got = nd.sketches(np.concatenate(sets), starts)
    assert (got != nd.UNFILLED).all()
    assert abs((got[1] == got[2]).mean() - 0.6) < 0.15


def test_shingle_sets_match_plain_python():
    texts = [t for _, t in corpus()]
    _, starts = nd.shingle_sets(pa.array(texts))
    assert np.diff(starts).tolist() == [len(shingles(t)) for t in texts]
