"""Near-duplicate documents by sketches of their word shingles.

Each document is the set of its five-word shingles. A fast similarity sketch throws all
shingles into bins by a hash, round after round, until every bin is filled; the share of
equal bins estimates the Jaccard similarity. Bands of bins find candidates, and the full
sets of both documents confirm each link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from shopflow.llm.graph import connected_components
from shopflow.llm.storage import stored
from shopflow.llm.text import LOWER, mix, split_words, text_slices

SHINGLE_WORDS = 5
BINS = 128
BAND_BINS = 4
"""At a similarity of 0.75 a pair misses all 32 bands of 4 bins once in 190,000 times."""

ORDER_BUCKETS = 1 << 18
UNFILLED = np.uint64(0xFFFFFFFFFFFFFFFF)
SIGNATURE = StructType([StructField("n_shingles", LongType()), StructField("node", LongType()),
                        StructField("bands", ArrayType(LongType()))])


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes: (hashes, starts).

    A text of fewer than five words is one shingle; one without words has none.
    """
    words = split_words(texts, LOWER)
    hashes, starts = words.hashes(), words.starts
    lengths = np.diff(starts)
    factor = np.uint64(0x9E3779B97F4A7C15)
    n = len(hashes)
    full = np.zeros(n, np.uint64)
    if n >= SHINGLE_WORDS:
        rolled = np.zeros(n - SHINGLE_WORDS + 1, np.uint64)
        for i in range(SHINGLE_WORDS):
            rolled = rolled * factor + hashes[i:n - SHINGLE_WORDS + 1 + i]
        full[:len(rolled)] = rolled
    counts = np.where(lengths >= SHINGLE_WORDS, lengths - SHINGLE_WORDS + 1, np.minimum(lengths, 1))
    for row in np.flatnonzero((lengths > 0) & (lengths < SHINGLE_WORDS)):
        value = 0
        for h in hashes[starts[row]:starts[row + 1]].tolist():
            value = (value * int(factor) + h) & 0xFFFFFFFFFFFFFFFF
        full[starts[row]] = value ^ int(lengths[row])
    ends = np.concatenate([[0], np.cumsum(counts)])
    picked = np.repeat(starts[:-1] - ends[:-1], counts) + np.arange(ends[-1])
    shingles = mix(full[picked])
    for first, last in zip(ends[:-1].tolist(), ends[1:].tolist()):
        shingles[first:last].sort()
    rows = np.repeat(np.arange(len(counts)), counts)
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (rows[1:] != rows[:-1])
    return shingles[new], np.concatenate([[0], np.cumsum(new)])[ends]


def sketches(shingles: np.ndarray, starts: np.ndarray, bins: int = BINS) -> np.ndarray:
    """One row of ``bins`` values per set; every bin of a non-empty set is filled.

    In the first ``bins`` rounds a hash picks each shingle's bin; round ``bins + i`` puts all
    into bin i. A bin keeps its smallest value, of which the round is the leading part, and
    a set leaves the game once all its bins are filled.
    """
    sets = len(starts) - 1
    filled = np.full(sets * bins, UNFILLED, np.uint64)
    rows = np.repeat(np.arange(sets), np.diff(starts))
    for turn in range(2 * bins):
        if not len(shingles):
            break
        drawn = mix(shingles, turn + 1)
        place = (drawn >> np.uint64(32)) % np.uint64(bins) if turn < bins else np.uint64(turn - bins)
        value = (np.uint64(turn) << np.uint64(56)) | (mix(drawn) >> np.uint64(8))
        np.minimum.at(filled, rows * bins + np.asarray(place, np.int64), value)
        waiting = (filled.reshape(sets, bins) == UNFILLED).any(axis=1)
        stay = waiting[rows]
        shingles, rows = shingles[stay], rows[stay]
    return filled.reshape(sets, bins)


@F.arrow_udf(SIGNATURE)
def signature(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Size of the shingle set, a 64-bit hash of the whole set, and a key for each band."""
    for batch in batches:
        parts = []
        for texts in text_slices(batch):
            shingles, starts = shingle_sets(texts)
            sizes = np.diff(starts)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles), dtype=np.uint64)])
            node = mix((sums[starts[1:]] - sums[starts[:-1]]) ^ sizes.astype(np.uint64))
            bands = sketches(shingles, starts).reshape(len(texts), -1, BAND_BINS)
            keys = np.zeros(bands.shape[:2], np.uint64)
            for i in range(BAND_BINS):
                keys = mix(keys ^ bands[:, :, i])
            keys = mix(keys ^ np.arange(keys.shape[1], dtype=np.uint64))
            keys = np.where(sizes[:, None] > 0, keys, 0)
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(len(texts) + 1, dtype=np.int32) * keys.shape[1]),
                pa.array(keys.ravel().view(np.int64)))
            parts.append(pa.StructArray.from_arrays(
                [pa.array(sizes.astype(np.int64)), pa.array(node.view(np.int64)), lists],
                names=["n_shingles", "node", "bands"]))
        yield pa.concat_arrays(parts) if parts else pa.array([], pa.struct(
            [("n_shingles", pa.int64()), ("node", pa.int64()), ("bands", pa.list_(pa.int64()))]))


@F.arrow_udf(LongType())
def shared_shingles(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Number of shingles that two texts have in common."""
    for left, right in batches:
        counts = np.zeros(len(left), np.int64)
        done = 0
        for part in text_slices(left):
            a = part.dictionary_encode()  # one text often meets many others in a row
            a_sets, a_starts = shingle_sets(a.dictionary)
            codes = a.indices.to_numpy()
            inner = done
            for other in text_slices(right.slice(done, len(part))):
                b_sets, b_starts = shingle_sets(other)
                for i in range(len(other)):
                    x = codes[inner - done + i]
                    own, its = a_sets[a_starts[x]:a_starts[x + 1]], b_sets[b_starts[i]:b_starts[i + 1]]
                    both = np.concatenate([own, its])
                    both.sort()
                    counts[inner + i] = np.count_nonzero(both[1:] == both[:-1])
                inner += len(other)
            done += len(part)
        yield pa.array(counts)


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b), with their set sizes, that are similar enough on their full sets."""
    a = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    b = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(b, "b").join(a, "a") \
        .withColumn("shared", shared_shingles("text_a", "text_b")) \
        .where(F.col("shared") * 100 >= percent * (F.col("size_a") + F.col("size_b") - F.col("shared"))) \
        .select("a", "b")


def _shingle_counts(texts: DataFrame) -> np.ndarray:
    """Number of texts with a shingle in each of ``ORDER_BUCKETS`` hash buckets: a table of fixed
    size, by which all texts order their shingles alike, rare ones first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(ORDER_BUCKETS, np.int64)
        for batch in batches:
            for part in text_slices(batch.column(0)):
                buckets = (shingle_sets(part)[0] % np.uint64(ORDER_BUCKETS)).astype(np.int64)
                total += np.bincount(buckets, minlength=ORDER_BUCKETS)
        found = np.flatnonzero(total)
        yield pa.record_batch({"bucket": pa.array(found), "n": pa.array(total[found])})

    rows = texts.select("text").mapInArrow(count, "bucket long, n long") \
        .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(ORDER_BUCKETS, np.int64)
    counts[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return counts


def _rare_shingles(texts: DataFrame, percent: int):
    """A column function: the rarest shingles of a text, with their places in its order.

    It gives so many that two texts whose similarity is ``percent`` or more share one of them.
    """
    counts = texts.sparkSession.sparkContext.broadcast(_shingle_counts(texts))

    @F.arrow_udf("array<struct<shingle:bigint,place:int>>")
    def rare(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = []
            for part in text_slices(batch):
                shingles, starts = shingle_sets(part)
                sizes = np.diff(starts)
                rows = np.repeat(np.arange(len(sizes)), sizes)
                seen = counts.value[(shingles % np.uint64(ORDER_BUCKETS)).astype(np.int64)]
                order = np.lexsort((shingles, seen, rows))
                place = np.arange(len(rows)) - starts[rows]
                chosen = place < (sizes + (-percent * sizes) // 100 + 1)[rows]
                found = pa.StructArray.from_arrays(
                    [pa.array(shingles[order][chosen].view(np.int64)), pa.array(place[chosen], pa.int32())],
                    names=["shingle", "place"])
                ends = np.concatenate([[0], np.cumsum(chosen)])[starts]
                parts.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.struct(
                [("shingle", pa.int64()), ("place", pa.int32())])))
    return rare


def _open_pairs(members: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Pairs that share a band, lie in different components and can still be similar enough.

    Crowded bands hold many texts around one passage or original that are not similar to each
    other. So their members meet by their rarest shingles instead, and only where these leave
    room for enough common ones after them.
    """
    mixed = members.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most")) \
        .where("least <> most").select("band")
    nodes = members.join(mixed, "band").select("node", "size", "component").distinct()
    nodes = stored(nodes.join(texts, "node"), "open-candidates")
    keyed = stored(nodes.select("node", "size", "component",
                                F.inline(_rare_shingles(nodes, percent)("text"))), "rare-shingles")
    shared = keyed.groupBy("shingle").agg(F.min("component").alias("least"), F.max("component").alias("most")) \
        .where("least <> most").select("shingle")
    keyed = keyed.join(shared, "shingle")
    room = F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place"))
    return keyed.alias("a").join(keyed.alias("b"), (F.col("a.shingle") == F.col("b.shingle"))
                                 & (F.col("a.component") < F.col("b.component"))
                                 & (room * (100 + percent) >= percent * (F.col("a.size") + F.col("b.size")))) \
        .select(F.col("a.node").alias("a"), F.col("b.node").alias("b"),
                F.col("a.size").alias("size_a"), F.col("b.size").alias("size_b")).distinct()


def _links(signed: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Confirmed links between different shingle sets that join all linked ones.

    Members of one band key are candidates for each other. First each is compared with one pivot,
    the member that shares most keys with others, which tends to be the original of its near
    copies. So a large group of near copies becomes one component with a comparison or two for each
    member. Then the pairs that could still join two components are compared, all of them.
    """
    nodes = signed.where("n_shingles > 0").groupBy("node") \
        .agg(F.min("row_key").alias("row_key"), F.first("n_shingles").alias("size"),
             F.first("bands").alias("bands"))
    keyed = nodes.select("node", "size", "row_key", F.explode("bands").alias("band"))
    shared = keyed.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = stored(keyed.join(shared, "band"), "band-members")
    weights = members.groupBy("node", "row_key").agg(F.sum("n").alias("weight"))
    texts = docs.select("text", F.xxhash64("doc_id", "text").alias("row_key")) \
        .join(weights.select("row_key", "node"), "row_key") \
        .groupBy("row_key", "node").agg(F.first("text").alias("text"))
    texts = stored(texts.select("node", "text"), "candidate-texts")
    pivots = members.join(weights.select("node", "weight"), "node") \
        .groupBy("band").agg(F.max(F.struct("weight", "node", "size")).alias("p"))
    pairs = members.join(pivots, "band").where("node <> p.node") \
        .where(F.least("size", "p.size") * 100 >= percent * F.greatest("size", "p.size")) \
        .select(F.col("p.node").alias("a"), F.col("node").alias("b"),
                F.col("p.size").alias("size_a"), F.col("size").alias("size_b")).distinct()
    links = stored(_confirmed(pairs, texts, percent), "confirmed-links")
    parts = members.select("band", "node", "size").join(connected_components(links), "node", "left") \
        .withColumn("component", F.coalesce("component", "node"))
    return links.union(stored(_confirmed(_open_pairs(parts, texts, percent), texts, percent), "confirmed-links"))


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id that links
    lead to, itself included) and ``kept`` (it is that document). Documents without words
    (null, empty or blank text) are linked with nothing. Rows that repeat a doc_id are rows
    like others. A row without doc_id is kept only where its whole group has none.
    """
    signed = stored(docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"),
                                signature("text").alias("s"))
                    .select("doc_id", "row_key", "s.*"), "signatures")
    rows = signed.select("doc_id", "n_shingles", "node")
    groups = connected_components(_links(signed, docs, percent))
    rows = rows.join(groups, "node", "left").withColumn("node", F.coalesce("component", "node"))
    least = rows.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("least"))
    return rows.join(least, (rows.node == least.node) & (rows.n_shingles > 0), "left") \
        .select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id")) \
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
