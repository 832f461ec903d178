"""Links between vectors against all pairs, compared by brute force."""

import numpy as np

from shopflow.llm import embeddings

SCHEMA = "vec_id long, embedding array<float>, label int, node string"


def brute_force(rows):
    """(id, number of links, smallest id reachable) of each row, and the links."""
    x = np.array([v for _, v, _ in rows], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([c for _, _, c in rows])
    near = (x @ x.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    reach = np.arange(len(rows))
    while True:
        new = np.minimum(reach, np.where(near, reach, len(rows)).min(axis=1))
        if (new == reach).all():
            return near.sum(axis=1), reach
        reach = new


def make_vectors(rng, groups=150, size=32):
    rows = []
    for _ in range(groups):
        base, label = rng.normal(size=size), int(rng.integers(0, 3))
        for _ in range(rng.choice([1, 2, 8])):
            noise = rng.normal(size=size) * rng.choice([0, 0.1, 0.25])
            rows.append((len(rows), np.float32(base + noise).tolist(), label))
    return rows


def test_most_links_are_found_and_none_is_wrong(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "KEY_MEMBERS", 16)  # many keys, as in a large table
    monkeypatch.setattr(embeddings, "BLOCK", 8)
    rows = make_vectors(np.random.default_rng(4))
    links, reach = brute_force(rows)
    docs = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(3)
    got = sorted(embeddings.near_duplicate_vectors(docs).collect())
    assert [r.vec_id for r in got] == list(range(len(rows)))
    found = np.array([r.n_links for r in got])
    assert (found <= links).all()
    assert found.sum() >= 0.98 * links.sum()
    assert np.mean([r.component_id == c for r, c in zip(got, reach)]) > 0.98
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_links_are_found_among_vectors_with_a_large_common_part(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "KEY_MEMBERS", 16)
    rng = np.random.default_rng(7)
    common = np.zeros(64)
    common[0] = 2.0
    x = common + rng.normal(size=(1500, 64)) / 8
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    aside = rng.normal(size=x.shape)
    aside -= (aside * x).sum(axis=1, keepdims=True) * x
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(np.concatenate([x, 0.94 * x + np.sqrt(1 - 0.94 ** 2) * aside]))]
    links, _ = brute_force(rows)
    got = embeddings.near_duplicate_vectors(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)).collect()
    assert 0.99 * links.sum() <= sum(r.n_links for r in got) <= links.sum()


def test_odd_vectors_are_linked_with_nothing(spark):
    v = [1.0, 2.0, -0.0]
    nothing = [None, [], [0.0, 0.0, 0.0], [1.0, None, 0.0], [float("nan"), 1.0, 1.0], [float("inf"), 1.0, 1.0], [1.0]]
    rows = [(i, e, 1, "") for i, e in enumerate(nothing)]
    rows += [(20, v, 1, ""), (21, [2.0, 4.0, 0.0], 1, ""), (21, v, 1, ""), (22, v, None, ""), (23, v, None, ""), (24, v, 2, "")]
    frame = spark.createDataFrame(rows, SCHEMA)
    got = sorted((r.vec_id, r.n_links, r.component_id) for r in embeddings.near_duplicate_vectors(frame).collect())
    assert got == [(i, 0, i) for i in range(7)] + [(20, 2, 20), (21, 2, 20), (21, 2, 20), (22, 0, 22), (23, 0, 23), (24, 0, 24)]
    assert embeddings.near_duplicate_vectors(frame.limit(0)).collect() == []
