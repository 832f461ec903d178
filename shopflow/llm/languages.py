"""Tell the language of documents by hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1. Three letters in a row are bound into one vector:
each is rotated by its place, and the three are multiplied. A document, and a language, is
the sum of the vectors of its letter triples. The nearest language by cosine wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from shopflow.llm.text import text_slices
from shopflow.llm.toxicity import held_out

DIMENSIONS = 1024
TRAINING_DOCUMENTS = 1000
"""At most so many documents of each language are learned from. Up to 1000, Spark drops the rest
before the shuffle, so a common language does not gather in one task."""

TRIPLES_AT_ONCE = 1 << 15
"""Vectors of so many different triples are in memory at a time; large alphabets have many more."""

UNKNOWN = "und"
PREDICTION = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())])


@dataclass
class Profiles:
    languages: list[str]
    common: np.ndarray
    vectors: np.ndarray


def _letter_vector(code: int) -> np.ndarray:
    return np.random.default_rng(code).integers(0, 2, DIMENSIONS).astype(np.int8) * 2 - 1


def document_vectors(texts: pa.Array) -> np.ndarray:
    """The vector of each text, scaled to length 1, or zero for a text without letters.

    Letters are in lower case; all other characters count as one blank between words.
    """
    encoded = [f" {t.lower()} ".encode("utf-32-le") for t in texts.fill_null("").to_pylist()]
    codes = np.frombuffer(b"".join(encoded), np.uint32)
    text = np.repeat(np.arange(len(encoded)), [len(e) // 4 for e in encoded])
    present = np.flatnonzero(np.bincount(codes, minlength=1))
    letters = [c for c in present.tolist() if chr(c).isalpha()]
    place = np.zeros(int(present[-1]) + 1 if len(present) else 1, np.int64)
    place[letters] = np.arange(1, len(letters) + 1)
    symbols = place[codes]
    kept = np.ones(len(symbols), bool)
    kept[1:] = (symbols[1:] > 0) | (symbols[:-1] > 0) | (text[1:] != text[:-1])
    symbols, text = symbols[kept], text[kept]
    size = len(letters) + 1
    triples = (symbols[:-2] * size + symbols[1:-1]) * size + symbols[2:]
    inside = (text[:-2] == text[2:]) & (symbols[1:-1] > 0)
    triples, text = triples[inside], text[:-2][inside]
    if size ** 3 <= 1 << 24:
        seen = np.bincount(triples, minlength=size ** 3) > 0
        distinct, index = np.flatnonzero(seen), (np.cumsum(seen) - 1)[triples]
    else:
        distinct, index = np.unique(triples, return_inverse=True)
    table = np.stack([_letter_vector(c) for c in (32, *letters)])
    out = np.zeros((len(encoded), DIMENSIONS), np.float32)
    starts = np.searchsorted(text, np.arange(len(encoded) + 1))
    counted = {row: np.unique(index[first:last], return_counts=True)
               for row, (first, last) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist())) if first < last}
    for begin in range(0, len(distinct), TRIPLES_AT_ONCE):
        some = distinct[begin:begin + TRIPLES_AT_ONCE]
        bound = np.roll(table, 2, axis=1)[some // size ** 2]
        bound *= np.roll(table, 1, axis=1)[some // size % size]
        bound *= table[some % size]
        for row, (own, counts) in counted.items():
            first, last = np.searchsorted(own, [begin, begin + len(some)])
            if first < last:
                out[row] += counts[first:last].astype(np.float32) @ bound[own[first:last] - begin].astype(np.float32)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def fit(docs: DataFrame, fit_on: Column | str = "true") -> Profiles:
    """Learn a profile for each value of ``lang``, from a bounded sample of its documents.

    ``fit_on`` is a condition on doc_id. What all profiles have in common is taken off, so
    that the cosine tells languages apart rather than text from other text.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    sample = docs.select("doc_id", "lang").where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull()) \
        .where(fit_on).withColumn("rank", F.row_number().over(order)) \
        .where(F.col("rank") <= TRAINING_DOCUMENTS).select("doc_id", F.col("lang").alias("language"))

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            done = 0
            for texts in text_slices(batch.column("text")):
                vectors = document_vectors(texts)
                for language, vector in zip(batch.column("language").slice(done).to_pylist(), vectors):
                    totals[language] = totals.get(language, 0) + vector.astype(np.float64)
                done += len(texts)
        yield pa.record_batch({"language": pa.array(list(totals), pa.string()),
                               "vector": pa.array([v.tolist() for v in totals.values()], pa.list_(pa.float64()))})

    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("language", "text") \
        .mapInArrow(bundle, "language string, vector array<double>").collect()
    languages = sorted({r[0] for r in rows})
    sums = np.zeros((len(languages), DIMENSIONS))
    for language, vector in rows:
        sums[languages.index(language)] += vector
    sums /= np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    common = sums.mean(axis=0) if len(languages) > 1 else np.zeros(DIMENSIONS)
    sums = sums - common
    return Profiles(languages, common.astype(np.float32),
                    (sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)).astype(np.float32))


def _predict(texts: pa.Array, profiles: Profiles) -> pa.Array:
    vectors = document_vectors(texts)
    known = vectors.any(axis=1)
    if not profiles.languages:
        return pa.StructArray.from_arrays([pa.array([UNKNOWN] * len(texts), pa.string()),
                                           pa.array(np.zeros(len(texts)))], names=PREDICTION.names)
    vectors = vectors - profiles.common
    cosine = vectors @ profiles.vectors.T / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    best = cosine.argmax(axis=1)
    score = np.where(known, np.clip(cosine.max(axis=1), 0, 1), 0).astype(np.float64)
    names = [profiles.languages[b] if k else UNKNOWN for b, k in zip(best.tolist(), known.tolist())]
    return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score)], names=PREDICTION.names)


def language(docs: DataFrame, profiles: Profiles):
    """A column function: ``lang_pred``, and as ``score`` its cosine, not below 0.

    A text that is null or has no letter gets ``und`` and 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(profiles))

    @F.arrow_udf(PREDICTION)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = Profiles(**shared.value)
        for batch in batches:
            parts = [_predict(texts, own) for texts in text_slices(batch)]
            yield pa.concat_arrays(parts or [_predict(pa.array([], pa.string()), own)])
    return predict


def predict_languages(docs: DataFrame) -> DataFrame:
    """Predict every document's language; learn only from documents outside a fixed quarter.

    Returns ``doc_id``, ``held_out`` (in that quarter), ``lang_pred`` and ``score``.
    """
    outside = held_out(4, 2)
    predict = language(docs, fit(docs, ~outside))
    return docs.select("doc_id", outside.alias("held_out"), predict("text").alias("p")) \
        .select("doc_id", "held_out", "p.*")
