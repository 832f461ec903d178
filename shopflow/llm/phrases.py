"""Find phrases of two to four words that occur together more often than their parts suggest.

Word ids are hashes of language and word, as wide as it takes for no frequent word to share its id. The
ids of a phrase are packed, and permuted so that the first one is spread evenly; this can be undone from
the others. Its upper bits (the quotient) say where in a filter the phrase stands, and only the rest is
stored, so counts are exact and small. Each task fills such filters, and those of all tasks are merged,
range by range. Phrases are counted only where all pairs of neighbours in them are frequent too.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.storage import stored
from shopflow.llm.text import LONG_SLICE_BYTES, LOWER, hash_strings, mix, split_words, text_slices

LEAST_COUNT = 30
LONGEST = 4
REPORTED = 2000
COVERED = 80
"""A phrase goes if a longer one has this percentage of its occurrences."""

UNKNOWN = "und"
BREAK = "A"
"""Stands for punctuation between words. Texts are in lower case by then, so no word has it."""

TO_WORDS = bytes(65 if chr(b) in ".,;:!?\n\x0b\x0c\r" else b for b in LOWER)
SAME = bytes(range(256))

ID_BITS = (32, 40, 48, 56, 64)
SIEVE_BITS = 26
"""Frequent words or pairs are marked in 2 ** 26 bits. A word that shares its bit with a frequent one
is counted for nothing, so the size of the sieve bears on the time only."""

RANGE_ENTRIES = 1 << 21
"""About so many phrases are merged at once, in one range of the filters."""

GRAM = "size int, gram array<long>, a long"


def _words(texts: pa.Array, languages: pa.Array) -> tuple:
    """Words of some texts: (split words, whether each is a word, language code of each, languages)."""
    texts = pa.concat_arrays([texts.cast(pa.large_string())])
    offsets, data = texts.buffers()[1:]
    clean = pa.LargeStringArray.from_buffers(
        len(texts), offsets, pa.py_buffer(data.to_pybytes().translate(TO_WORDS) if data else b""), offset=texts.offset)
    words = split_words(pc.replace_substring(clean, BREAK, f" {BREAK} "), SAME)
    coded = languages.fill_null(UNKNOWN).dictionary_encode()
    at = words.vocabulary.index(BREAK).as_py()
    return words, words.codes != at, coded.indices.to_numpy()[words.rows()], coded.dictionary


def _hashes(words: np.ndarray, languages: np.ndarray, seed: int) -> np.ndarray:
    return mix(words + mix(languages, seed + 1), seed)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        done = 0
        for texts in text_slices(batch.column("text"), LONG_SLICE_BYTES):
            yield _words(texts, batch.column("lang").slice(done, len(texts)))
            done += len(texts)


def _vocabulary(docs: DataFrame, seed: int) -> DataFrame:
    """Every word of each language, its 64-bit ``hash`` and its number of occurrences ``n``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, real, language, languages in _slices(batches):
            size = max(len(words.vocabulary), 1)
            keys, n = np.unique(language[real].astype(np.int64) * size + words.codes[real], return_counts=True)
            lang, word = pa.array(keys // size), pa.array(keys % size)
            hashed = _hashes(hash_strings(words.vocabulary.take(word)), hash_strings(languages.take(lang)), seed) \
                if len(keys) else np.zeros(0, np.uint64)
            yield pa.record_batch({"hash": hashed.view(np.int64), "lang": languages.take(lang).cast(pa.string()),
                                   "word": words.vocabulary.take(word).cast(pa.string()), "n": n.astype(np.int64)})

    return docs.mapInArrow(count, "hash long, lang string, word string, n long") \
        .groupBy("hash", "lang", "word").agg(F.sum("n").alias("n"))


def _upper(value: str, bits: int) -> Column:
    return F.shiftrightunsigned(value, 64 - bits) if bits < 64 else F.col(value)


def _word_ids(docs: DataFrame) -> tuple[DataFrame, int, int]:
    """The vocabulary with an ``id`` for each word, how many bits ids have, and the seed of their hashes.

    A frequent word shares its id with no other word, whether this is frequent or not.
    """
    seed = 0
    while True:
        words = stored(_vocabulary(docs, seed), "vocabulary")
        for bits in ID_BITS:
            ids = words.withColumn("id", _upper("hash", bits))
            if ids.groupBy("id").agg(F.count(F.lit(1)).alias("words"), F.max("n").alias("most")) \
                    .where((F.col("words") > 1) & (F.col("most") >= LEAST_COUNT)).isEmpty():
                return ids, bits, seed
        seed += 1


def permuted(grams: np.ndarray, bits: int, back: bool = False) -> np.ndarray:
    """Spread the first id of each row by the others, or undo it. One-to-one on ids of so many bits."""
    by = np.zeros(len(grams), np.uint64)
    for column in grams.T[:0:-1]:
        by = mix(column + by)
    first = grams[:, 0] - by if back else grams[:, 0] + by
    return np.column_stack([first & np.uint64(2 ** bits - 1), grams[:, 1:]])


def merge_filters(filters: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """One filter with the counts of all: distinct permuted rows in order, and how often each occurred."""
    rows, counts = (np.concatenate(part) for part in zip(*filters))
    if not len(rows):
        return rows, counts
    order = np.lexsort(rows.T[::-1])
    rows = rows[order]
    firsts = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]).any(axis=1)))
    return rows[firsts], np.add.reduceat(counts[order], firsts)


def _packed(values: np.ndarray, width: int) -> bytes:
    return values.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - width:].tobytes()


def _unpacked(data: memoryview, width: int, n: int) -> np.ndarray:
    wide = np.zeros((n, 8), np.uint8)
    wide[:, 8 - width:] = np.frombuffer(data, np.uint8, n * width).reshape(n, width)
    return wide.view(">u8").ravel().astype(np.uint64)


def write_filter(rows: np.ndarray, counts: np.ndarray, bits: int) -> bytes:
    """A filter whose rows have a first id of ``bits`` bits at most, as bytes.

    The quotients take a bit for each row and one for each possible quotient. A count takes a byte,
    and eight more from 255 on.
    """
    n = len(rows)
    upper = max(min(n.bit_length() - 1, bits), 0)
    rest = np.uint64(bits - upper)
    quotient = (rows[:, 0] >> rest).astype(np.int64) if upper else np.zeros(n, np.int64)
    marks = np.ones(n + 2 ** upper, np.uint8)
    marks[np.cumsum(np.bincount(quotient, minlength=2 ** upper)) + np.arange(2 ** upper)] = 0
    remainder = rows[:, 0] & np.uint64(2 ** int(rest) - 1)
    return b"".join([struct.pack("<qbb", n, upper, rows.shape[1]), np.packbits(marks).tobytes(),
                     _packed(remainder, -(-int(rest) // 8)), *(_packed(c, 8) for c in rows.T[1:]),
                     np.minimum(counts, 255).astype(np.uint8).tobytes(), counts[counts >= 255].astype("<i8").tobytes()])


def read_filter(data: bytes, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows and counts that ``write_filter`` was given."""
    n, upper, columns = struct.unpack_from("<qbb", data)
    view, rest = memoryview(data)[10:], bits - upper
    size = -(-(n + 2 ** upper) // 8)
    marks = np.unpackbits(np.frombuffer(view, np.uint8, size), count=n + 2 ** upper)
    quotient = np.cumsum(marks == 0)[marks == 1].astype(np.uint64)
    view, width = view[size:], -(-rest // 8)
    first = _unpacked(view, width, n) | (quotient << np.uint64(rest) if upper else np.uint64(0))
    view, rows = view[n * width:], [first]
    for _ in range(columns - 1):
        rows.append(_unpacked(view, 8, n))
        view = view[n * 8:]
    counts = np.frombuffer(view, np.uint8, n).astype(np.int64)
    counts[counts == 255] = np.frombuffer(view[n:], "<i8")
    return np.column_stack(rows), counts


def _sieve(frequent: DataFrame, place: Column):
    """Mark the places, 0 to 2 ** SIEVE_BITS, of frequent words or pairs. Its size does not depend on the data."""
    marks = frequent.select(place.alias("place")) \
        .groupBy(F.shiftright("place", 5).cast("int").alias("at")) \
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 31 as int))")).alias("bits")).toArrow()
    sieve = np.zeros(2 ** (SIEVE_BITS - 5), np.uint32)
    sieve[marks["at"].to_numpy()] = marks["bits"].to_numpy()
    return frequent.sparkSession.sparkContext.broadcast(sieve)


def _frequent_phrases(docs: DataFrame, sizes: tuple[int, ...], known: int, sieve, bits: int, seed: int,
                      ranges: int) -> DataFrame:
    """Phrases of the given sizes that are frequent: ``size``, ``gram`` (its permuted ids) and count ``a``.

    All their parts of ``known`` words are marked in the sieve. ``ranges`` is a power of two.
    """
    upper = ranges.bit_length() - 1
    rest = np.uint64(bits - upper)

    def marked(rows: np.ndarray) -> np.ndarray:
        place = (rows[:, 0] >> np.uint64(bits - SIEVE_BITS)).astype(np.int64)
        return (sieve.value[place >> 5] >> (place & 31).astype(np.uint32)) & 1 == 1

    def emit(filters: list[tuple]) -> Iterator[pa.RecordBatch]:
        rows, counts = merge_filters(filters)
        # Ranges are the upper bits of the first id, so each one's rows stand together.
        part = (rows[:, 0] >> rest).astype(np.int64) if upper else np.zeros(len(rows), np.int64)
        edges = np.searchsorted(part, np.arange(ranges + 1))
        rows[:, 0] &= np.uint64(2 ** int(rest) - 1)
        found = [(rows.shape[1], i, write_filter(rows[a:b], counts[a:b], int(rest)))
                 for i, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if a < b]
        if found:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found), (pa.int32(), pa.int32(), pa.binary()))],
                                  names=["size", "part", "filter"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {size: [] for size in sizes}
        for words, real, language, languages in _slices(batches):
            if not real.any():
                continue
            ids = _hashes(words.hashes(), hash_strings(languages)[language], seed) >> np.uint64(64 - bits)
            text = words.rows()
            good = real.copy()  # whether the known part that begins at a word is frequent
            for step in range(1, known):
                good[:-step] &= real[step:] & (text[step:] == text[:-step])
                good[-step:] = False
            at = np.flatnonzero(good)
            good[at] = marked(permuted(np.column_stack([ids[at + i] for i in range(known)]), bits))
            for size in sizes:
                last = size - known
                whole = good[:len(good) - last].copy()
                for step in range(1, last + 1):
                    whole &= good[step:len(good) - last + step]
                whole &= text[last:] == text[:len(text) - last]
                at = np.flatnonzero(whole)
                rows = permuted(np.column_stack([ids[at + i] for i in range(size)]), bits)
                held[size].append(merge_filters([(rows, np.ones(len(rows), np.int64))]))
                if sum(len(rows) for rows, _ in held[size]) > RANGE_ENTRIES:
                    yield from emit(held[size])
                    held[size] = []
        for filters in filter(None, held.values()):
            yield from emit(filters)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, entries = None, [], 0

        def finished() -> Iterator[pa.RecordBatch]:
            rows, counts = merge_filters(held)
            rows, counts = rows[counts >= LEAST_COUNT], counts[counts >= LEAST_COUNT]
            rows[:, 0] |= np.uint64(current[1]) << rest if upper else np.uint64(0)
            grams = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * current[0], pa.int32()),
                                             pa.array(rows.ravel().view(np.int64)))
            yield pa.record_batch({"size": pa.array([current[0]] * len(rows), pa.int32()), "gram": grams,
                                   "a": pa.array(counts, pa.int64())})

        for batch in batches:
            for size, part, data in zip(*(column.to_pylist() for column in batch.columns)):
                if current and current != (size, part):
                    yield from finished()
                    held, entries = [], 0
                current = size, part
                held.append(read_filter(data, int(rest)))
                entries += len(held[-1][0])
                if entries > 2 * RANGE_ENTRIES:
                    held = [merge_filters(held)]
                    entries = len(held[0][0]) // 2  # so that a range of many different rows is not merged each time
        if current:
            yield from finished()

    return docs.mapInArrow(count, "size int, part int, filter binary") \
        .repartition("size", "part").sortWithinPartitions("size", "part").mapInArrow(merge, GRAM)


def _original(bits: int):
    """A column function that undoes the permutation of ids."""
    @F.arrow_udf("array<long>")
    def original(grams: pa.Array) -> pa.Array:
        sizes = pc.list_value_length(grams).to_numpy()
        flat, starts = grams.flatten().to_numpy().view(np.uint64), np.cumsum(sizes) - sizes
        out = flat.copy()
        for size in np.unique(sizes):
            at = starts[sizes == size]
            out[at] = permuted(np.column_stack([flat[at + i] for i in range(size)]), bits, back=True)[:, 0]
        return pa.ListArray.from_arrays(pa.array(np.append(starts, len(flat)), pa.int32()), pa.array(out.view(np.int64)))
    return original


def _exact(column: str) -> Column:
    return F.col(column).cast("decimal(20,0)")


def _scored(counts: DataFrame) -> DataFrame:
    """Phrases with the counts ``l`` and ``r`` of their parts where they are cut with the lowest ``score``."""
    parts = counts.select(F.col("gram").alias("part"), F.col("a").alias("n_part"))
    cuts = counts.where(F.size("gram") > 1) \
        .select("gram", "a", F.explode(F.expr("sequence(1, size(gram) - 1)")).alias("k")) \
        .withColumn("first", F.expr("slice(gram, 1, k)")).withColumn("rest", F.expr("slice(gram, k + 1, size(gram))"))
    both = cuts.join(parts.toDF("first", "l"), "first").join(parts.toDF("rest", "r"), "rest")
    score = F.expr("(cast(a as decimal(20,0)) * 2000000) div (cast(l as decimal(20,0)) + cast(r as decimal(20,0)))")
    return both.groupBy("gram", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")) \
        .select("gram", "a", "cut.l", "cut.r", "cut.score")


def _uncovered(scored: DataFrame) -> DataFrame:
    """Leave out phrases that mostly occur within one longer phrase."""
    inner = F.expr("flatten(transform(sequence(2, size(gram) - 1), n -> "
                   "transform(sequence(1, size(gram) - n + 1), i -> slice(gram, i, n))))")
    longer = scored.where(F.size("gram") > 2).select(F.explode(inner).alias("gram"), F.col("a").alias("longer")) \
        .groupBy("gram").agg(F.max("longer").alias("longer"))
    return scored.join(longer, "gram", "left") \
        .where(F.col("longer").isNull() | (_exact("longer") * 100 < _exact("a") * COVERED)).drop("longer")


def collocations(docs: DataFrame, reported: int = REPORTED) -> DataFrame:
    """The best phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    ``docs`` has ``text`` and ``lang``; a null language is ``und`` and a null text is empty. Words end at
    blanks and tabs, phrases also at punctuation and line ends; A-Z count as a-z. A phrase occurs ``a``
    times, at least 30. Cut in two, its parts occur ``l`` and ``r`` times, and its score is
    2,000,000 a / (l + r), for the cut that makes it lowest. ``n`` is the number of words of the language.
    Repeated rows count each time. An empty table gives no phrases. Other columns are not read.
    """
    docs = docs.select("text", "lang")
    words, bits, seed = _word_ids(docs)
    total = words.agg(F.sum("n")).first()[0] or 0
    ranges = 1 << (total // RANGE_ENTRIES).bit_length()
    frequent = words.where(F.col("n") >= LEAST_COUNT)
    sieve = _sieve(frequent, _upper("hash", SIEVE_BITS))
    pairs = stored(_frequent_phrases(docs, (2,), 1, sieve, bits, seed, ranges), "pairs")
    sieve = _sieve(pairs, F.shiftrightunsigned(F.get("gram", F.lit(0)), bits - SIEVE_BITS))
    longer = stored(_frequent_phrases(docs, tuple(range(3, LONGEST + 1)), 2, sieve, bits, seed, ranges), "phrases")
    phrases = pairs.union(longer).select(_original(bits)("gram").alias("gram"), "a")
    counts = stored(phrases.union(frequent.select(F.array("id"), "n")), "phrase-counts")
    kept = _uncovered(stored(_scored(counts), "scored-phrases"))
    spelled = kept.select("*", F.posexplode("gram").alias("at", "id")).join(frequent.select("id", "lang", "word"), "id") \
        .groupBy("gram", "lang", "a", "l", "r", "score").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("words")) \
        .withColumn("phrase", F.array_join("words.word", " "))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = spelled.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= reported)
    return best.join(words.groupBy("lang").agg(F.sum("n").alias("n")), "lang") \
        .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
