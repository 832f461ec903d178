"""Token ids in flat binary files that give access by document key.

A file holds the ids of consecutive documents, one after another, as little-endian unsigned
integers of 16 bits, or of 32 if the vocabulary needs them. Behind them, in NumPy's .npz form,
stands an index: a minimal perfect hash gives every document key a slot of its own, and the slot
has a fingerprint of the key and the place of the document's ids. So a lookup takes the same few
steps however many documents there are, and needs no table of keys. The file ends with
the length of the index as 8 bytes and the letters ``TOKS``.

Spark writes and reads the files, so they may lie wherever Spark's tables may.
"""

from __future__ import annotations

import io
import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.llm.storage import stored
from shopflow.llm.text import LONG_SLICE_BYTES, mix, text_slices
from shopflow.llm.tokens import encode, read_tokenizer

END_ID = 2
FILE_TOKENS = 8 << 20
MARK = "TOKS"
ROOM = 1.5


def _keys(doc_ids: np.ndarray, given: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """64-bit keys of documents: by doc_id, whether there is one, and its count among repeats."""
    return mix(doc_ids.astype(np.uint64), 1) ^ mix((2 * copies + ~given).astype(np.uint64), 2)


def build_hash(keys: np.ndarray) -> list[np.ndarray]:
    """Levels of a minimal perfect hash of distinct keys.

    On each level a key that has its place for itself sets a bit there; the others go on to
    the next level. A key's slot is the number of set bits before its own.
    """
    levels = []
    while len(keys):
        size = int(ROOM * len(keys)) + 8
        at = (mix(keys, len(levels) + 3) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(at, minlength=size)[at] == 1
        bits = np.zeros(size, bool)
        bits[at[alone]] = True
        levels.append(bits)
        keys = keys[~alone]
    return levels


def find_slots(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The slot of each key. An unknown key gets any slot, or -1; its fingerprint tells."""
    slots, base = np.full(len(keys), -1, np.int64), 0
    for number, bits in enumerate(levels):
        at = (mix(keys, number + 3) % np.uint64(len(bits))).astype(np.int64)
        ranks = np.cumsum(bits)
        here = bits[at] & (slots < 0)
        slots[here] = base + ranks[at[here]] - 1
        base += int(ranks[-1])
    return slots


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys, 99) >> np.uint64(32)).astype(np.uint32)


def _file(doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray, place: tuple[int, int], width: str) -> bytes:
    given = doc_ids.is_valid().to_numpy(zero_copy_only=False)
    values = doc_ids.fill_null(0).to_numpy()
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (given[1:] != given[:-1])
    copies = np.arange(len(values)) - np.maximum.accumulate(np.where(new, np.arange(len(values)), 0))
    keys = _keys(values, given, copies)
    levels = build_hash(keys)
    slots = find_slots(levels, keys)
    index = {"place": np.array(place), "sizes": np.array([len(b) for b in levels], np.int64),
             "bits": np.packbits(np.concatenate(levels)), "doc_ids": values, "given": given, "copies": copies}
    for name, column in (("fingerprints", _fingerprints(keys)), ("starts", np.cumsum(sizes) - sizes),
                         ("lengths", sizes)):
        index[name] = np.empty_like(column)
        index[name][slots] = column
    out = io.BytesIO()
    np.savez(out, **index)
    return ids.astype(width).tobytes() + out.getvalue() + len(out.getvalue()).to_bytes(8, "little")


class TokenFile:
    """One file's content: ``documents()`` lists its keys and ``locate`` finds their ids."""

    def __init__(self, content: bytes):
        view = memoryview(content)
        end = len(view) - len(MARK) - 8
        size = int.from_bytes(view[end:end + 8], "little")
        self.index = dict(np.load(io.BytesIO(view[end - size:end])))
        total = int(self.index["lengths"].sum())
        self.ids = np.frombuffer(view[:end - size], f"<u{(end - size) // max(total, 1)}" if total else "<u2")
        sizes = self.index["sizes"]
        bits = np.unpackbits(self.index["bits"], count=int(sizes.sum())).astype(bool)
        self.levels = np.split(bits, np.cumsum(sizes)[:-1])

    def documents(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.index["doc_ids"], self.index["given"], self.index["copies"]

    def locate(self, doc_ids: np.ndarray, given: np.ndarray, copies: np.ndarray):
        """Whether each key is in the file, and the start and length of its ids."""
        keys = _keys(doc_ids, given, copies)
        slots = find_slots(self.levels, keys)
        found = (slots >= 0) & (self.index["fingerprints"][slots] == _fingerprints(keys))
        return found, self.index["starts"][slots], self.index["lengths"][slots]


def write_token_files(docs: DataFrame, path: str, tokenizer: str, file_tokens: int = FILE_TOKENS) -> None:
    """Tokenize whole texts and write their ids to new folder ``path``, in ascending doc_id order.

    Each document ends with id 2; a null text is an empty one. Documents without doc_id come
    first. Rows that repeat a doc_id are kept and numbered. A file has the documents that bring
    it to ``file_tokens`` ids; a single longer document is not cut.
    """
    definition = read_tokenizer(tokenizer)
    largest = max(json.loads(definition)["model"]["vocab"].values(), default=0)
    width = "<u2" if largest < 0xFF00 else "<u4"
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total, number = [], 0, 0
        task = TaskContext.get().partitionId()

        def close():
            ids = np.concatenate([h[1] for h in held])
            sizes = np.concatenate([h[2] for h in held])
            doc_ids = pa.concat_arrays([h[0] for h in held])
            return pa.record_batch({"file": pa.array([_file(doc_ids, ids, sizes, (task, number), width)], pa.binary())})

        for batch in batches:
            done = 0
            for texts in text_slices(batch.column("text"), LONG_SLICE_BYTES):
                ids, starts = encode(texts, shared.value, END_ID)
                held.append((batch.column("doc_id").slice(done, len(texts)), ids.astype(width), np.diff(starts)))
                done, total = done + len(texts), total + len(ids)
                if total >= file_tokens:
                    yield close()
                    held, total, number = [], 0, number + 1
        if held:
            yield close()

    order = ["doc_id", F.xxhash64("text")]
    docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*order).sortWithinPartitions(*order) \
        .mapInArrow(files, "file binary").select(F.col("file").cast("string")) \
        .write.option("lineSep", MARK).option("maxRecordsPerFile", 1).text(path)


def read_documents(spark: SparkSession, path: str, doc_ids: list[int] | None = None,
                   with_ids: bool = True) -> DataFrame:
    """Read documents from token files: all of them, or those with the given doc_ids.

    Returns ``doc_id``, ``copy`` (from 0 among equal doc_ids of a file), ``task`` and ``number``
    (the order of the files), ``start`` (in the file), ``n_tokens``, ``ids_crc32`` and, if asked
    for, ``ids``, both over little-endian unsigned 32-bit ids. Every row is found by its key.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch.column(0):
                if not value.as_buffer().size:
                    continue
                file = TokenFile(value.as_buffer())
                keys = file.documents() if doc_ids is None else (
                    np.array(doc_ids, np.int64), np.ones(len(doc_ids), bool), np.zeros(len(doc_ids), np.int64))
                found, starts, lengths = file.locate(*keys)
                values, given, copies = (k[found] for k in keys)
                starts, lengths = starts[found], lengths[found]
                raw = [file.ids[a:a + n].astype("<u4").tobytes() for a, n in zip(starts.tolist(), lengths.tolist())] \
                    if with_ids else None
                checks = map(zlib.crc32, raw) if with_ids else (
                    zlib.crc32(file.ids[a:a + n].astype("<u4")) for a, n in zip(starts.tolist(), lengths.tolist()))
                n = len(values)
                task, number = file.index["place"].tolist()
                out = {"doc_id": pa.array(values, pa.int64(), mask=~given), "copy": pa.array(copies, pa.int64()),
                       "task": pa.array([task] * n, pa.int64()), "number": pa.array([number] * n, pa.int64()),
                       "start": pa.array(starts, pa.int64()), "n_tokens": pa.array(lengths, pa.int64()),
                       "ids_crc32": pa.array(checks, pa.int64())}
                if with_ids:
                    out["ids"] = pa.array(raw, pa.binary())
                yield pa.record_batch(out)

    schema = "doc_id long, copy long, task long, number long, start long, n_tokens long, ids_crc32 long"
    return spark.read.format("binaryFile").load(path).select("content") \
        .mapInArrow(read, schema + (", ids binary" if with_ids else ""))


def stored_documents(spark: SparkSession, path: str) -> DataFrame:
    """What token files hold: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32`` per document."""
    rows = stored(read_documents(spark, path, with_ids=False), "token-file-rows")
    sizes = rows.groupBy("task", "number").agg(F.sum("n_tokens").alias("size"))
    before = F.sum("size").over(Window.orderBy("task", "number").rowsBetween(Window.unboundedPreceding, -1))
    bases = sizes.select("task", "number", F.coalesce(before, F.lit(0)).alias("base"))  # a row for each file
    return rows.join(bases, ["task", "number"]) \
        .select("doc_id", (F.col("base") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")
