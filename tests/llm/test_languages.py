"""Language identification on held-out and odd texts. The languages here are made up for the tests."""

import random
import subprocess
import sys
import zlib

import numpy as np
import pyarrow as pa

from shopflow.llm import languages

SYLLABLES = {"aa": ["ka", "to", "mi", "ren", "su"], "bb": ["sch", "er", "ung", "ein", "ge"], "cc": ["що", "ли", "не", "ры", "ко"]}
SCHEMA = "doc_id long, text string, lang string, source string"


def text(lang, draw, words=40):
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=3)) for _ in range(words))


def test_held_out_and_odd_texts(spark):
    draw = random.Random(1)
    rows = [(i, text(lang, draw), lang, "s") for i, lang in enumerate(draw.choices(list(SYLLABLES), [8, 1, 1], k=400))]
    odd = [(1000, None, "aa", None), (1001, "", "bb", "s"), (1002, "12 + 3!", None, "s"), (1003, text("bb", draw, 30_000), None, "s"),
           (1004, text("cc", draw), None, "s"), (1004, text("cc", draw), None, "s"), (None, text("aa", draw), None, "s")]
    docs = spark.createDataFrame(rows + odd, SCHEMA).withColumnRenamed("source", "lang_pred")  # a clashing name
    got = languages.predict_languages(docs).collect()
    by_id = {r.doc_id: r for r in got}
    assert len(got) == len(rows) + len(odd)
    assert all(by_id[i].lang_pred == lang and 0 < by_id[i].score <= 1 for i, _, lang, _ in rows)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in got if r.doc_id is not None)
    assert [(by_id[i].lang_pred, by_id[i].score) for i in (1000, 1001, 1002)] == [("und", 0)] * 3
    assert [by_id[i].lang_pred for i in (1003, 1004, None)] == ["bb", "cc", "aa"]


def test_labels_of_held_out_documents_are_not_learned(spark):
    draw = random.Random(2)
    held = [i for i in range(400) if zlib.crc32(str(i).encode()) % 4 == 2]
    rows = [(i, text("cc" if i in held else "aa", draw), "cc" if i in held else "aa", "s") for i in range(400)]
    assert {r.lang_pred for r in languages.predict_languages(spark.createDataFrame(rows, SCHEMA)).collect()} == {"aa"}


def test_no_documents_and_no_labels(spark):
    assert languages.predict_languages(spark.createDataFrame([], SCHEMA)).collect() == []
    unlabelled = spark.createDataFrame([(1, "some text", None, "s")], SCHEMA)
    assert [r.lang_pred for r in languages.predict_languages(unlabelled).collect()] == ["und"]


def test_blocks_of_triples_change_nothing(monkeypatch):
    texts = pa.array([text(lang, random.Random(4)) for lang in SYLLABLES] + [None, "", "é"])
    whole = languages.document_vectors(texts)
    monkeypatch.setattr(languages, "TRIPLES_AT_ONCE", 7)
    assert np.allclose(languages.document_vectors(texts), whole, atol=1e-6)


def test_large_alphabets_need_little_memory():
    """Four megabytes of random made-up text with 5,000 different letters, in a process of its own."""
    code = """
import random, resource
import pyarrow as pa
from shopflow.llm import languages
before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
draw = random.Random(1)
languages.document_vectors(pa.array(["".join(chr(0x4E00 + draw.randrange(5000)) for _ in range(1_300_000))]))
print((resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before) // 1024)
"""
    used = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True).stdout
    assert int(used) < 700
