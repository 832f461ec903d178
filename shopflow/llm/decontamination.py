"""Find passages of benchmark items inside documents.

An item is cut into windows of consecutive words. A window lies in a document only if all its
words do, so its rarest word alone, counted over all documents, is the prefix that a set join
needs. Each place of that word in a document gives one possible start of the window, which must
leave room for the whole window and is then compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from shopflow.llm.text import ALPHANUMERIC, split_words, text_slices

WINDOW_WORDS = 10
ITEMS_AT_ONCE = 20_000
"""Items whose windows are sent to the executors together; more items take more steps."""

PASSAGES = StructType([
    StructField("n_words", LongType()),
    StructField("passages", ArrayType(StructType([
        StructField("first", IntegerType()), StructField("end", IntegerType()),
        StructField("item_id", LongType())])))])


@dataclass
class Windows:
    """Windows ordered by their rarest word. Window i has ``length[i]`` words of ``words`` from
    ``first[i]``, the rarest of them at ``place[i]``, and belongs to item ``item[i]``. Word w
    is the rarest of the windows from ``begin[w]`` up to ``begin[w + 1]``."""

    vocabulary: pa.Array
    words: np.ndarray
    first: np.ndarray
    length: np.ndarray
    place: np.ndarray
    item: np.ndarray
    begin: np.ndarray


def _frequencies(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """How often each word of ``vocabulary`` occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value), np.int64)
        for batch in batches:
            for texts in text_slices(batch.column(0)):
                words = split_words(texts, ALPHANUMERIC)
                ids = pc.index_in(words.vocabulary, shared.value.cast(words.vocabulary.type))
                seen = np.bincount(words.codes, minlength=len(words.vocabulary))
                known = ids.is_valid().to_numpy(zero_copy_only=False)
                total[ids.drop_null().to_numpy()] += seen[known]
        found = np.flatnonzero(total)
        yield pa.record_batch({"word": pa.array(found), "n": pa.array(total[found])})

    rows = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n")).collect()
    counts = np.zeros(len(vocabulary), np.int64)
    for word, n in rows:
        counts[word] = n
    return counts


def _windows(items: pa.Table, docs: DataFrame, size: int) -> Windows:
    split = split_words(items["text"].combine_chunks(), ALPHANUMERIC)
    lengths = np.diff(split.starts)
    sizes = np.minimum(lengths, size)
    counts = np.where(lengths > 0, lengths - sizes + 1, 0)
    row = np.repeat(np.arange(len(lengths)), counts)
    within = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    first, length = split.starts[row] + within, sizes[row]
    rarity = _frequencies(docs, split.vocabulary)[split.codes]
    steps = np.arange(size)
    inside = np.minimum(first[:, None] + steps, max(len(split.codes) - 1, 0))
    seen = np.where(steps < length[:, None], rarity[inside] if len(row) else 0, np.iinfo(np.int64).max)
    place = seen.argmin(axis=1) if len(row) else np.zeros(0, np.int64)
    rarest = split.codes[first + place]
    order = np.argsort(rarest, kind="stable")
    begin = np.concatenate([[0], np.cumsum(np.bincount(rarest, minlength=len(split.vocabulary)))])
    return Windows(split.vocabulary, split.codes, first[order], length[order], place[order], row[order], begin)


def _occurrences(texts: pa.Array, index: Windows) -> tuple[np.ndarray, ...]:
    """Each occurrence of a window, by text and item: (text, item, first word, end), and the
    number of words of each text."""
    words = split_words(texts, ALPHANUMERIC)
    known = pc.index_in(words.vocabulary, index.vocabulary.cast(words.vocabulary.type))
    ids = known.fill_null(-1).to_numpy(zero_copy_only=False)[words.codes] if len(words.codes) \
        else np.zeros(0, np.int64)
    windows_of = np.append(np.diff(index.begin), 0)  # the last one is for id -1
    at = np.flatnonzero(windows_of[ids])
    times = windows_of[ids[at]]
    window = np.repeat(index.begin[ids[at]] - (np.cumsum(times) - times), times) + np.arange(times.sum())
    text = np.repeat(words.rows()[at], times)
    start = np.repeat(at, times) - index.place[window]
    fits = (start >= words.starts[text]) & (start + index.length[window] <= words.starts[text + 1])
    window, text, start = window[fits], text[fits], start[fits]
    for step in range(int(index.length.max(initial=0))):
        beyond = step >= index.length[window]
        here = np.where(beyond, 0, start + step), np.where(beyond, 0, index.first[window] + step)
        same = beyond | (ids[here[0]] == index.words[here[1]])
        window, text, start = window[same], text[same], start[same]
    start = start - words.starts[text]
    item, end = index.item[window], start + index.length[window]
    order = np.lexsort((start, item, text))
    return text[order], item[order], start[order], end[order], np.diff(words.starts)


def _passages(texts: pa.Array, index: Windows, item_ids: pa.Array) -> pa.Array:
    """Occurrences with overlapping or adjoining windows of one item joined into passages."""
    text, item, start, end, n_words = _occurrences(texts, index)
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (start[1:] > end[:-1])
    last = np.append(new[1:], True) if len(new) else new
    spans = pa.StructArray.from_arrays(
        [pa.array(start[new], pa.int32()), pa.array(end[last], pa.int32()), item_ids.take(pa.array(item[new]))],
        names=["first", "end", "item_id"])
    offsets = np.searchsorted(text[new], np.arange(len(texts) + 1))
    return pa.StructArray.from_arrays(
        [pa.array(n_words, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)],
        names=["n_words", "passages"])


def find_passages(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Add column ``benchmark_match`` to ``docs``: ``n_words`` and ``passages``.

    A passage has its ``first`` word, its ``end`` (exclusive) and the ``item_id`` it comes from:
    a run of ``size`` or more consecutive words of the item, or the whole item if that is
    shorter. Words are runs of letters and digits, with A-Z in lower case; any character
    beyond ASCII counts as a letter. Null or empty texts have no words, and items without
    words match nothing. Rows and other columns of ``docs`` stay as they are.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null")
    rows = items.toLocalIterator(prefetchPartitions=False)
    found = []
    while True:
        block = [row for _, row in zip(range(ITEMS_AT_ONCE), rows)]
        if not block and found:
            break
        table = pa.table({"item_id": pa.array([r[0] for r in block], pa.int64()),
                          "text": pa.array([r[1] for r in block], pa.string())})
        index = spark.sparkContext.broadcast(
            (vars(_windows(table, docs, size)), table["item_id"].combine_chunks()))
        found.append(_matcher(index)("text"))
    match = found[0] if len(found) == 1 else F.struct(
        found[0]["n_words"].alias("n_words"),
        F.sort_array(F.flatten(F.array(*[m["passages"] for m in found]))).alias("passages"))
    return docs.withColumn("benchmark_match", match)


def _matcher(index):
    @F.arrow_udf(PASSAGES)
    def match(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fields, item_ids = index.value
        windows = Windows(**fields)
        for batch in batches:
            parts = [_passages(texts, windows, item_ids) for texts in text_slices(batch)]
            yield pa.concat_arrays(parts or [_passages(pa.array([], pa.string()), windows, item_ids)])
    return match


def covered_words(passages):
    """Number of words inside any of the passages, as a column."""
    ordered = F.sort_array(F.transform(passages, lambda p: F.struct(p["first"], p["end"])))
    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        ordered, F.struct(zero.alias("n"), zero.alias("end")),
        lambda done, p: F.struct(
            (done["n"] + F.greatest(zero, p["end"] - F.greatest(done["end"], p["first"]))).alias("n"),
            F.greatest(done["end"], p["end"].cast("bigint")).alias("end")),
        lambda done: done["n"])


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: how many of its words lie in passages of which items."""
    passages = F.col("m.passages")
    items = F.sort_array(F.array_distinct(F.transform(passages, lambda p: p["item_id"].cast("string"))))
    return find_passages(docs.select("doc_id", "text"), benchmark) \
        .select("doc_id", F.col("benchmark_match").alias("m")) \
        .select("doc_id", F.col("m.n_words").alias("n_words"), covered_words(passages).alias("n_hit"),
                F.size(items).cast("long").alias("n_items"),
                F.sha2(F.concat_ws(",", items), 256).alias("items_sha256")) \
        .withColumn("contaminated", F.col("n_hit") > 0)
