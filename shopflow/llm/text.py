"""Splitting Arrow text columns into words and hashing them, without a Python loop over words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
"""Lower-cases A-Z and leaves every other byte, so UTF-8 text stays valid."""

ALPHANUMERIC = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in LOWER)
"""Lower-cases A-Z and turns ASCII characters other than letters and digits into blanks."""

SLICE_BYTES = 4 << 20
"""Steps need many times the memory of the text they take at once, and worker processes keep much of it."""

LONG_SLICE_BYTES = 16 << 20
"""For steps that gain from seeing more repeats of a word at once."""


@dataclass
class Words:
    """The words of a column: ``codes`` index ``vocabulary``; text i has the codes from
    ``starts[i]`` up to ``starts[i + 1]``."""

    codes: np.ndarray
    vocabulary: pa.Array
    starts: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word of ``codes``."""
        if not len(self.vocabulary):
            return np.zeros(0, np.uint64)
        return hash_strings(self.vocabulary)[self.codes]

    def rows(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def hash_strings(strings: pa.Array) -> np.ndarray:
    return pd.util.hash_array(strings.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit integers evenly (the splitmix64 finalizer); one-to-one for a seed."""
    x = x + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut a column into runs of rows of about ``max_bytes``, so that the memory a step needs
    does not depend on how long the texts of a batch are. No text is cut."""
    texts = texts.fill_null("")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
        yield texts.slice(first, last - first)
        first = last


def split_words(texts: pa.Array, table: bytes) -> Words:
    """Words of each text: ``table`` maps every byte, then ASCII white space separates.

    A null text has no words.
    """
    texts = pa.concat_arrays([texts.fill_null("").cast(pa.large_string())])
    offsets, data = texts.buffers()[1:]
    clean = pa.LargeStringArray.from_buffers(
        len(texts), offsets, pa.py_buffer(data.to_pybytes().translate(table) if data else b""),
        offset=texts.offset)
    lists = pc.ascii_split_whitespace(clean)
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    starts = lists.offsets.to_numpy().astype(np.int64)
    starts = starts - starts[0]
    blank = encoded.dictionary.index("").as_py()
    if blank >= 0:  # white space at either end of a text gives an empty string
        kept = codes != blank
        starts = np.concatenate([[0], np.cumsum(kept)])[starts]
        codes = codes[kept]
    return Words(codes, encoded.dictionary, starts)
