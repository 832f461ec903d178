"""Score documents for toxicity with a factorization machine over hashed terms.

Besides one weight for each term, the machine learns a short vector for each, and the product
of two vectors weighs the two terms together. So an insult next to the mention of a group can
count for more than both alone. Terms are words and their first letters, so that inflected
forms share what is learned about a stem.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from shopflow.llm.text import ALPHANUMERIC, hash_strings, mix, split_words, text_slices

HASHES = 1 << 18
BUCKETS = 2 * HASHES
"""The first half is for terms that a text has, the second for those it has more than once."""

STEM_LETTERS = (4, 5, 6, 7)
TRAINING_DOCUMENTS = 6000
"""At most so many labelled documents of each class are learned from."""

LEAST_DOCUMENTS = 4
MOST_TERMS = 8192
FACTORS = 8
TURNS = 30
STEP = 0.1
PENALTY = 1e-4


@dataclass
class Machine:
    """``place`` gives each bucket's row in ``weights`` and ``vectors``, or -1."""

    place: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray


def _terms(texts: pa.Array, place: np.ndarray) -> np.ndarray:
    """Distinct (text, place of a term) as ``text * BUCKETS + place``, sorted."""
    words = split_words(texts, ALPHANUMERIC)
    rows = words.rows() * BUCKETS
    lower = pc.utf8_lower(words.vocabulary)
    found = []
    for letters in (None, *STEM_LETTERS):
        terms = lower if letters is None else pc.utf8_slice_codeunits(lower, 0, letters)
        bucket = (mix(hash_strings(terms), letters or 0) % np.uint64(HASHES)).astype(np.int64) \
            if len(terms) else np.zeros(0, np.int64)
        if letters is not None:
            bucket = np.where(pc.utf8_length(lower).to_numpy(zero_copy_only=False) >= letters, bucket, -1)
        wanted = (bucket >= 0) & ((place[bucket] >= 0) | (place[bucket + HASHES] >= 0))
        own = np.where(wanted, bucket, -1)[words.codes]
        once, times = np.unique(rows[own >= 0] + own[own >= 0], return_counts=True)
        found += [once, once[times > 1] + HASHES]
    keys = np.concatenate(found)
    at = place[keys % BUCKETS]
    return np.unique((keys // BUCKETS * BUCKETS + at)[at >= 0])


def _sampled(docs: DataFrame, labels: DataFrame, fit_on) -> tuple[np.ndarray, list[np.ndarray]]:
    """Labels and buckets of the training documents."""
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()) \
        .where(fit_on).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64("doc_id")
    sample = None
    for kind in (0, 1):
        part = known.where(F.col("toxic") == kind).orderBy(order, "doc_id").limit(TRAINING_DOCUMENTS)
        sample = part if sample is None else sample.union(part)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = np.arange(BUCKETS)
        for batch in batches:
            done = 0
            for texts in text_slices(batch.column("text")):
                keys = _terms(texts, every)
                starts = np.searchsorted(keys, np.arange(len(texts) + 1) * BUCKETS)
                terms = pa.ListArray.from_arrays(pa.array(starts, pa.int32()),
                                                 pa.array(keys % BUCKETS, pa.int32()))
                yield pa.record_batch({"toxic": batch.column("toxic").slice(done, len(texts)), "terms": terms})
                done += len(texts)

    table = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id") \
        .select(F.col("toxic").cast("int").alias("toxic"), "text") \
        .mapInArrow(extract, "toxic int, terms array<int>").toArrow()
    y = table["toxic"].to_numpy().astype(np.float64)
    lists = table["terms"].combine_chunks()
    rows = np.split(lists.flatten().to_numpy(), lists.offsets.to_numpy()[1:-1]) if len(lists) else []
    return y, rows


def fit(docs: DataFrame, labels: DataFrame, fit_on: Column | str = "true") -> Machine:
    """Learn from the labelled documents that ``fit_on``, a condition on doc_id, picks.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). The machine is fitted on a bounded sample
    of each class, drawn by a hash of doc_id. Both classes weigh the same in all, so a score of
    0.5 parts them however rare one is. With a single class, or none, all documents score alike.
    """
    y, rows = _sampled(docs, labels, fit_on)
    place = np.full(BUCKETS, -1, np.int64)
    share = np.where(y > 0, y.mean(), 1 - y.mean()) if len(y) else y
    if len(set(y)) < 2:
        return Machine(place, 8.0 if y.any() else -8.0, np.zeros(0), np.zeros((0, FACTORS)))
    flat, sizes = np.concatenate(rows), [len(r) for r in rows]
    toxic = np.repeat(y, sizes)
    both = np.bincount(flat, minlength=BUCKETS)
    ones = np.bincount(flat, toxic, minlength=BUCKETS)
    expected = both * y.mean()
    strength = np.where(both >= LEAST_DOCUMENTS, np.abs(ones - expected) / np.sqrt(expected + 1), -1)
    chosen = np.argsort(-strength, kind="stable")[:MOST_TERMS]
    chosen = chosen[strength[chosen] > 0]
    place[chosen] = np.arange(len(chosen))

    rng = np.random.default_rng(0)
    weights, bias = np.zeros(len(chosen), np.float32), 0.0
    vectors = rng.normal(0, 0.01, (len(chosen), FACTORS)).astype(np.float32)
    seen = [np.full_like(weights, 1e-8), np.full_like(vectors, 1e-8), 1e-8]
    active = [place[r][place[r] >= 0] for r in rows]
    for _ in range(TURNS):
        order = rng.permutation(len(y))
        for first in range(0, len(order), 256):
            batch = order[first:first + 256]
            x = np.zeros((len(batch), len(chosen)), np.float32)
            for i, r in enumerate(batch):
                x[i, active[r]] = 1
            sums = x @ vectors
            logit = bias + x @ weights + 0.5 * (sums ** 2 - x @ vectors ** 2).sum(axis=1)
            error = ((1 / (1 + np.exp(-np.clip(logit, -30, 30))) - y[batch])
                     / (2 * share[batch] * len(batch))).astype(np.float32)
            own = x.T @ error
            steps = [own + PENALTY * weights,
                     x.T @ (error[:, None] * sums) - own[:, None] * vectors + PENALTY * vectors, error.sum()]
            for s, g in zip(seen[:2], steps[:2]):
                s += g ** 2
            seen[2] += steps[2] ** 2
            weights -= STEP * steps[0] / np.sqrt(seen[0])
            vectors -= STEP * steps[1] / np.sqrt(seen[1])
            bias -= STEP * steps[2] / np.sqrt(seen[2])
    return Machine(place, float(bias), weights, vectors)


def _scores(texts: pa.Array, machine: Machine) -> np.ndarray:
    keys = _terms(texts, machine.place)
    row, term = keys // BUCKETS, keys % BUCKETS
    n = len(texts)
    logit = machine.bias + np.bincount(row, machine.weights[term], minlength=n)
    for v in machine.vectors.T:
        logit += 0.5 * (np.bincount(row, v[term], minlength=n) ** 2 - np.bincount(row, v[term] ** 2, minlength=n))
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def toxicity(docs: DataFrame, machine: Machine):
    """A column function: the probability, 0 to 1, that a text is toxic.

    It reads whole texts. Null and empty texts get the score of a text without known terms.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(machine))

    @F.arrow_udf(DoubleType())
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = Machine(**shared.value)
        for batch in batches:
            parts = [_scores(texts, own) for texts in text_slices(batch)]
            yield pa.array(np.concatenate([np.zeros(0), *parts]))
    return score


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document; learn only from documents outside a fixed fifth.

    Returns ``doc_id``, ``held_out`` (in that fifth, chosen by a checksum of doc_id),
    ``score`` and ``predicted`` (1 from a score of 0.5). A row without doc_id is not held out.
    """
    outside = held_out(5, 0)
    score = toxicity(docs, fit(docs, labels, ~outside))
    return docs.select("doc_id", outside.alias("held_out"), score("text").alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def held_out(parts: int, part: int):
    """Whether the row is in one of ``parts`` equal parts by the checksum of its doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))
