"""Token ids, packing and token files against the tokenizer run on each text by itself."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from shopflow.llm import packing, token_files, tokens

ODD = [None, "", " ", "\n\t", "Hello, World!  it's 2024", "éa  x y\x1cz\x85q", "İstanbul ΣΑΣ",
       "<|endoftext|> a<|startoftext|>b", "#" * 70, "日本語 テキスト🙂", "a" * 6000, "word " * 9000]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokens.default_tokenizer())


def make_docs():
    rng = random.Random(2)
    texts = ODD + ["".join(rng.choices("abé. \n'#9Z", k=rng.choice([3, 50, 2000]))) for _ in range(80)]
    rows = [(rng.randrange(-500, 500), t) for t in texts]
    return rows + [rows[20], rows[20], (None, "no id"), (None, "no id"), (None, "other")]


def whole(tokenizer, text, end):
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [end]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_files_give_back_every_document(spark, scratch, tokenizer):
    rows = make_docs()
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, start long")
    path = os.path.join(scratch, "tokens")
    token_files.write_token_files(docs.repartition(3), path, tokens.default_tokenizer(), file_tokens=9000)
    got = sorted(token_files.stored_documents(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id is None for r in got] == sorted([i is None for i, _ in rows], reverse=True)
    ids = [r.doc_id for r in got if r.doc_id is not None]
    assert ids == sorted(ids)
    assert [r.start for r in got] == np.cumsum([0] + [r.n_tokens for r in got])[:-1].tolist()
    want = sorted((str(i), len(e), crc(e)) for i, e in ((i, whole(tokenizer, t, 2)) for i, t in rows))
    assert sorted((str(r.doc_id), r.n_tokens, r.ids_crc32) for r in got) == want
    some = {rows[3][0], rows[15][0], 10**9}
    found = token_files.read_documents(spark, path, sorted(some)).collect()
    assert {r.doc_id for r in found} == some - {10**9}
    assert all(zlib.crc32(r.ids) == r.ids_crc32 for r in found)


def test_empty_table_of_tokens(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    path = os.path.join(scratch, "none")
    token_files.write_token_files(docs, path, tokens.default_tokenizer())
    assert token_files.stored_documents(spark, path).collect() == []
    assert packing.packed_documents(docs, tokens.default_tokenizer()).collect() == []


def test_perfect_hash_is_minimal():
    keys = np.random.default_rng(1).integers(0, 2**63, 20000).astype(np.uint64)
    levels = token_files.build_hash(keys)
    assert sorted(token_files.find_slots(levels, keys).tolist()) == list(range(20000))


def test_packing_keeps_all_tokens_without_gaps(spark, tokenizer):
    rows = make_docs()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = packing.packed_documents(docs, tokens.default_tokenizer(), 256).collect()
    want = []
    for i, t in rows:
        ids = whole(tokenizer, t, 0)
        want += [(str(i), p, s, len(ids[s:s + 256]), crc(ids[s:s + 256])) for p, s in enumerate(range(0, len(ids), 256))]
    assert sorted((str(r.doc_id), r.piece, r.start, r.length, r.ids_crc32) for r in got) == sorted(want)
    ends = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 256
    assert len(ends) <= -(-sum(ends.values()) // 256) + 1
    sequences = packing.packed_sequences(docs, tokens.default_tokenizer(), 256).collect()
    assert {r.sequence_id: len(r.ids) // 4 for r in sequences} == ends


@pytest.mark.parametrize("seed", range(5))
def test_plan_matches_best_fit_piece_by_piece(seed):
    rng = random.Random(seed)
    counts = {n: rng.choice([1, 3, 50]) for n in rng.sample(range(1, 101), 40)}
    rooms = []
    for n in sorted((n for n, c in counts.items() for _ in range(c)), reverse=True):
        fits = [r for r in rooms if r >= n]
        if fits:
            rooms.remove(min(fits))
        rooms.append((min(fits) if fits else 100) - n)
    plan = packing.plan_sequences(counts, 100)
    ends = {}
    for length in counts:
        runs = sorted(p for p in plan if p[0] == length) + [(length, counts[length], 0, 1, 0)]
        for (_, rank, first, repeat, offset), after in zip(runs, runs[1:]):
            for i in range(after[1] - rank):
                ends[first + i // repeat] = ends.get(first + i // repeat, 0) + length
    assert max(ends.values()) <= 100
    assert len(ends) == len(rooms)
