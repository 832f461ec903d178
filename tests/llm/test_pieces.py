"""Piece ids and their texts against the library that the model file belongs to."""

import hashlib
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from shopflow.llm import pieces

ODD = [None, "", " ", "  two  spaces ", "\n\t\x00", "▁a ▁▁ b", "<s> </s> <0x41>", "🙂日本語のテキスト", "é" * 3000,
       "=" * 5000, " " * 70, "x" * 100000, "word " * 30000, "Ünïcödé ﬁ １２３"]


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(model_file=pieces.default_model())


def test_ids_are_those_of_the_library(processor):
    with open(pieces.default_model(), "rb") as file:
        encoder = pieces.PieceEncoder(file.read())
    rng = random.Random(3)
    for letters in [" ", "a ", "the in", "ab▁ ", "日本語の", "=-#* \n", "01 .", "éà🙂<s>", " abcdefghijklmnopqrstuvwxyz"]:
        for _ in range(300):
            text = "".join(rng.choices(letters, k=rng.randint(0, 60)))
            assert np.frombuffer(encoder.encode(text), "<u4").tolist() == processor.encode(text, add_bos=True, add_eos=True)


def test_texts_are_cut_into_blocks_between_words(processor, monkeypatch):
    monkeypatch.setattr(pieces, "BLOCK", 7)
    with open(pieces.default_model(), "rb") as file:
        encoder = pieces.PieceEncoder(file.read())
    for text in ["some words  and     spaces between    them ", "unbrokenunbrokenunbroken"]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == processor.encode(text, add_bos=True, add_eos=True)


def test_round_trips_of_odd_documents(spark, processor):
    rows = [(i, t, "k") for i, t in enumerate(ODD)] + [(None, "no id", "k"), (3, ODD[3], "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    want = []
    for i, text, _ in rows:
        ids = processor.encode(text or "", add_bos=True, add_eos=True)
        want.append((str(i), len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                     hashlib.sha256(processor.decode(ids).encode()).hexdigest()))
    got = pieces.round_trips(docs, pieces.default_model()).collect()
    assert sorted((str(r.doc_id), *r[1:]) for r in got) == sorted(want)
    assert pieces.round_trips(docs.limit(0), pieces.default_model()).collect() == []


def test_ids_and_texts_can_be_turned_into_each_other(spark):
    encode, decode = pieces.piece_columns(pieces.default_model())
    docs = spark.createDataFrame([("Two words.",), ("",), (None,)], "text string").coalesce(1)
    got = docs.select(encode("text").alias("ids")).select("ids", decode("ids").alias("text")).collect()
    assert [r.text for r in got] == ["Two words.", "", ""] and [len(r.ids) for r in got][1:] == [8, 8]
