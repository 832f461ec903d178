"""Pack tokenized documents into training sequences of a fixed length.

Best-fit packing puts each piece where it leaves the least room. Here it runs over how many
pieces have each length, not over the pieces: the plan says which places of which sequences
take lengths of each kind. Every piece then gets its place by its rank among pieces of its length.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.storage import stored
from shopflow.llm.text import LONG_SLICE_BYTES, text_slices
from shopflow.llm.tokens import encode, read_tokenizer

SEQUENCE_TOKENS = 2048
END_ID = 0


def tokenized_pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS,
                     with_ids: bool = True, slice_bytes: int = LONG_SLICE_BYTES) -> DataFrame:
    """Tokenize whole texts and cut those of more than ``size`` tokens into pieces.

    Each document ends with id 0; a null text is an empty one and has that id alone. Returns
    ``doc_id``, ``piece`` (from 0), ``start``, ``length``, ``ids_crc32`` and, if asked for,
    ``ids``, both over little-endian unsigned 32-bit ids. A task encodes about ``slice_bytes`` of
    text at once: less needs less memory and more time.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in text_slices(batch.column("text"), slice_bytes):
                ids, starts = encode(texts, shared.value, END_ID)
                lengths = np.diff(starts)
                pieces = -(-lengths // size)
                row = np.repeat(np.arange(len(texts)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * size
                length = np.minimum(lengths[row] - start, size)
                first = starts[row] + start
                raw = memoryview(ids.astype("<u4").tobytes())
                parts = [raw[4 * a:4 * b] for a, b in zip(first.tolist(), (first + length).tolist())]
                out = {"doc_id": batch.column("doc_id").slice(done, len(texts)).take(pa.array(row)),
                       "piece": pa.array(piece, pa.int32()), "start": pa.array(start), "length": pa.array(length),
                       "ids_crc32": pa.array([zlib.crc32(p) for p in parts], pa.int64())}
                if with_ids:
                    out["ids"] = pa.array([bytes(p) for p in parts], pa.binary())
                yield pa.record_batch(out)
                done += len(texts)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + (", ids binary" if with_ids else "")
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def plan_sequences(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[int, ...]]:
    """Best fit, longest first, over ``counts`` pieces of each length.

    A row (length, rank, sequence, repeat, offset) says: pieces of this length from this rank
    on fill sequences from this one on, ``repeat`` in each, the first at ``offset``. Sequences
    with equal room are planned together, so the plan has a few rows for each length, however
    many pieces there are.
    """
    rooms: dict[int, list[tuple[int, int]]] = {}  # room left -> runs (first sequence, how many)
    order: list[int] = []
    plan, used = [], 0

    def put(room: int, first: int, n: int) -> None:
        if room and n:
            if room not in rooms:
                bisect.insort(order, room)
            rooms.setdefault(room, []).append((first, n))

    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            at = bisect.bisect_left(order, length)
            if at < len(order):
                room = order[at]
                first, n = rooms[room].pop()
                if not rooms[room]:
                    del rooms[room], order[at]
            else:
                room, first, n = size, used, -(-left // (size // length))
                used += n
            repeat = min(room // length, left)
            full = min(n, left // repeat)
            plan.append((length, rank, first, repeat, size - room))
            put(room - repeat * length, first, full)
            put(room, first + full, n - full)
            rank, left = rank + full * repeat, left - full * repeat
    return plan


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces, each with a ``length`` of 1 to ``size``.

    Pieces fill a sequence without gaps from offset 0. Other columns stay as they are. Equal
    rows are different pieces. ``pieces`` is read more than once, so it should be a table.
    """
    # Ranks come in two steps, so that one very common length is not ordered in one task.
    keyed = pieces.withColumn("_key", F.xxhash64(*pieces.columns)) \
        .withColumn("_part", F.pmod("_key", F.lit(1024)))
    counts = stored(keyed.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n")), "piece-counts")
    totals = {r[0]: r[1] for r in counts.groupBy("length").agg(F.sum("_n")).collect()}  # at most ``size`` rows
    plan = np.array(plan_sequences(totals, size), np.int64).reshape(-1, 5)
    shared = pieces.sparkSession.sparkContext.broadcast(plan[np.lexsort((plan[:, 1], plan[:, 0]))])
    before = F.sum("_n").over(Window.partitionBy("length").orderBy("_part")
                              .rowsBetween(Window.unboundedPreceding, -1))
    bases = counts.select("length", "_part", F.coalesce(before, F.lit(0)).alias("_base"))
    within = F.row_number().over(Window.partitionBy("length", "_part").orderBy("_key")) - 1
    ranked = keyed.withColumn("_within", within).join(bases, ["length", "_part"])

    @F.arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        rows = shared.value
        size_of, at = length.to_numpy(), rank.to_numpy()
        spread = int(rows[:, 1].max(initial=0)) + int(at.max(initial=0)) + 1
        run = rows[np.searchsorted(rows[:, 0] * spread + rows[:, 1], size_of * spread + at, "right") - 1]
        step = at - run[:, 1]
        return pa.StructArray.from_arrays(
            [pa.array(run[:, 2] + step // run[:, 3]), pa.array(run[:, 4] + step % run[:, 3] * size_of)],
            names=["sequence_id", "offset"])

    return ranked.withColumn("_place", place("length", F.col("_base") + F.col("_within"))) \
        .select(*pieces.columns, "_place.*")


def packed_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS,
                     with_ids: bool = False, slice_bytes: int = LONG_SLICE_BYTES) -> DataFrame:
    """Tokenize ``docs`` and pack them: one row per piece, with its place in a sequence."""
    return pack(stored(tokenized_pieces(docs, tokenizer, size, with_ids, slice_bytes), "pieces"), size)


def packed_sequences(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """The packed sequences themselves: ``sequence_id``, ``doc_ids`` and ``ids``, which are
    little-endian unsigned 32-bit integers in one binary value."""
    part = F.struct("offset", "doc_id", "ids")
    return packed_documents(docs, tokenizer, size, with_ids=True).groupBy("sequence_id") \
        .agg(F.sort_array(F.collect_list(part)).alias("parts")) \
        .select("sequence_id", F.col("parts.doc_id").alias("doc_ids"),
                F.aggregate("parts.ids", F.lit(b""), lambda a, b: F.concat(a, b)).alias("ids"))
