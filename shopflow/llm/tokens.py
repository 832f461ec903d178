"""Token ids of text columns, by a vocabulary file of the ``tokenizers`` library."""

from __future__ import annotations

import hashlib
import os
import sys
from array import array
from types import ModuleType

import numpy as np
import pyarrow as pa

from shopflow.llm.text import split_words

SAME = bytes(range(256))
TOKENIZER_FILE = "word_bpe_49k.json"
WORDS_AT_ONCE = 4096
KEPT_WORDS = 200_000


def default_tokenizer() -> str:
    """The vocabulary file in the folder that the environment names in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def read_tokenizer(path: str) -> str:
    """The tokenizer as JSON text, which travels to the executors with the job."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _kept(definition: str) -> tuple:
    """The tokenizer and the ids of words that recur. The worker process keeps both from task to
    task, in a module of its own, since each task gets new copies of this package's functions."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
    from tokenizers import Tokenizer

    place = vars(sys.modules.setdefault("kept_tokenizers", ModuleType("kept_tokenizers")))
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in place:
        place[key] = Tokenizer.from_str(definition), {}
    return place[key]


def _word_ids(words: list[str], counts: np.ndarray, definition: str) -> list[bytes]:
    """The ids of each word as unsigned 32-bit integers."""
    tokenizer, known = _kept(definition)
    ids = list(map(known.get, words))
    missing = [i for i, found in enumerate(ids) if found is None]
    for first in range(0, len(missing), WORDS_AT_ONCE):
        part = missing[first:first + WORDS_AT_ONCE]
        for i, e in zip(part, tokenizer.encode_batch_fast([words[i] for i in part], add_special_tokens=False)):
            ids[i] = array("I", e.ids).tobytes()
    for i in missing:
        if len(known) >= KEPT_WORDS:
            break
        if counts[i] > 1:
            known[words[i]] = ids[i]
    return ids


def encode(texts: pa.Array, definition: str, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of each text, then ``end_id``: (ids, starts). A null text is an empty one.

    This tokenizer drops white space and never joins letters across it, so each distinct
    word is encoded once and its ids are copied to wherever it occurs.
    """
    words = split_words(texts, SAME)
    counts = np.bincount(words.codes, minlength=len(words.vocabulary))
    encoded = _word_ids(words.vocabulary.to_pylist(), counts, definition) + [array("I", [end_id]).tobytes()]
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
    flat = np.frombuffer(b"".join(encoded), np.uint32)
    begins = np.cumsum(sizes) - sizes
    codes = np.insert(words.codes.astype(np.int64), words.starts[1:], len(encoded) - 1)
    starts = words.starts + np.arange(len(words.starts))  # in words, each end counted as one
    counts = sizes[codes]
    ends = np.concatenate([[0], np.cumsum(counts)])
    ids = flat[np.repeat(begins[codes] - ends[:-1], counts) + np.arange(ends[-1])]
    return ids, ends[starts]
