"""Encode texts to the ids of a SentencePiece merge model, and decode ids to texts.

Merging starts from single characters and joins the best-scored neighbours again and again. The
same pieces come out of a search from left to right: take the longest piece that matches, as long as
merging the last two pieces by themselves gives these two again, else a shorter one, and step back
where none fits. Positions from which no way leads on are marked, so none is tried twice and the time
is proportional to the length of the text.
"""

from __future__ import annotations

import hashlib
import os
import re
import sys
from array import array
from collections.abc import Iterator
from functools import lru_cache
from types import ModuleType

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
"""Stands for a space inside the model."""

KEPT_WORDS = 250_000
KEPT_PAIRS = 250_000
BLOCK = 1_000_000
"""About so many characters of a text are cut into parts at once."""


def default_model() -> str:
    """The model file in the folder that the environment names in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


class PieceEncoder(dict):
    """Maps each part of a normalised text, as ``cut`` finds it, to its ids as unsigned 32-bit integers.

    Parts that were asked for are kept, up to ``KEPT_WORDS`` of them.
    """

    def __init__(self, model: bytes):
        from ahocorasick import Automaton
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)
        p = self.processor
        ids = [i for i in range(p.get_piece_size()) if not (p.is_control(i) or p.is_byte(i) or p.is_unknown(i))]
        self.ids = {p.id_to_piece(i): i for i in ids}
        self.scores = {piece: p.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [p.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.automaton = Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, len(piece))
        self.automaton.make_automaton()
        self.fits = lru_cache(KEPT_PAIRS)(self.fits)
        self.shorter = lru_cache(None)(self.shorter)  # asked for pieces of the model only
        # No piece goes on after a space that follows another character, so texts can be cut there.
        inner = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.ids)
        self.cut = re.compile("(?s).+" if inner else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.block = re.compile("(?s).+" if inner else f"(?s).{{1,{BLOCK}}}{SPACE}*[^{SPACE}]*")

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text by plain merging."""
        pieces = list(text)
        while True:
            joined = [self.scores.get(a + b) for a, b in zip(pieces, pieces[1:])]
            found = [score for score in joined if score is not None]
            if not found:
                return pieces
            at = joined.index(max(found))
            pieces[at:at + 2] = [pieces[at] + pieces[at + 1]]

    def fits(self, last: str, piece: str) -> bool:
        """Whether merging leaves the two pieces as they are; ``last`` is empty at the start."""
        return self.merged(last + piece) == ([last, piece] if last else [piece])

    def shorter(self, piece: str) -> str:
        """The longest piece that the given one begins with, or an empty string."""
        return next((piece[:n] for n in range(len(piece) - 1, 0, -1) if n == 1 or piece[:n] in self.ids), "")

    def pieces(self, text: str) -> list[str]:
        """The pieces of a text, from left to right."""
        longest = bytearray(b"\1" * len(text))  # characters that are no piece stand for themselves
        for end, size in self.automaton.iter(text):
            longest[end - size + 1] = size
        failed = bytearray(len(text) + 1)
        found: list[str] = []
        at, piece, fits = 0, None, self.fits
        while at < len(text):
            if piece is None:
                piece = text[at:at + longest[at]]
            last = found[-1] if found else ""
            while piece and (failed[at + len(piece)] or not fits(last, piece)):
                piece = self.shorter(piece)
            if piece:
                found.append(piece)
                at, piece = at + len(piece), None
            else:
                failed[at] = 1
                found.pop()
                at, piece = at - len(last), self.shorter(last)
        return found

    def __missing__(self, part: str) -> bytes:
        pieces = self.pieces(part)
        try:
            ids = array("I", map(self.ids.__getitem__, pieces)).tobytes()
        except KeyError:  # characters that are no piece are written as bytes
            ids = array("I", (i for piece in pieces for i in (
                [self.ids[piece]] if piece in self.ids else map(self.bytes.__getitem__, piece.encode())))).tobytes()
        if len(self) < KEPT_WORDS and len(part) < 100:
            self[part] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """All ids of a text, between the begin and the end id."""
        blocks = self.block.finditer(self.processor.normalize(text))
        ids = [b"".join(map(self.__getitem__, self.cut.findall(block[0]))) for block in blocks]
        begin, end = (array("I", [i]).tobytes() for i in (self.processor.bos_id(), self.processor.eos_id()))
        return b"".join([begin, *ids, end])


def _kept(model: bytes) -> PieceEncoder:
    """The encoder of a model. The worker process keeps it from task to task, in a module of its own."""
    place = vars(sys.modules.setdefault("kept_piece_encoders", ModuleType("kept_piece_encoders")))
    key = hashlib.sha256(model).hexdigest()
    if key not in place:
        place[key] = PieceEncoder(model)
    return place[key]


def piece_columns(model_path: str) -> tuple:
    """Two column functions for a model file: from text to ids, and from ids to text.

    Ids are one binary value of little-endian unsigned 32-bit integers. They begin and end with the
    model's ids for this. A null text is an empty one; null ids give a null text.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _kept(model)
        for texts in batches:
            yield pa.array([encoder.encode(text.as_py() or "") for text in texts], pa.binary())

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = _kept(model).processor
        for values in batches:
            yield pa.array([processor.decode(array("I", ids.as_py()).tolist()) if ids.is_valid else None
                            for ids in values], pa.string())
    return encode, decode


def encoded_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, the ``ids`` of its whole text and the text ``decoded`` from them.

    A null text counts as an empty one, which has the begin and end id only. Each row is encoded by
    itself, so repeated rows give repeated results. Other columns are not read.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    # One function for both, so that a task needs one Python worker and one copy of the model.
    @F.arrow_udf("struct<ids:binary,decoded:string>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _kept(model)
        for texts in batches:
            ids = [encoder.encode(text.as_py() or "") for text in texts]
            decoded = pa.array((encoder.processor.decode(array("I", i).tolist()) for i in ids), pa.string())
            yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), decoded], names=["ids", "decoded"])

    return docs.select("doc_id", both("text").alias("pieces")).select("doc_id", "pieces.*")


def round_trips(docs: DataFrame, model_path: str) -> DataFrame:
    """Number of ids of each document, and checksums of its ids and of the text they decode to."""
    def checksum(value: Column) -> Column:
        return F.sha2(value, 256)

    return encoded_documents(docs, model_path).select(
        "doc_id", F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"),
        checksum(F.col("ids")).alias("ids_sha256"), checksum(F.col("decoded").cast("binary")).alias("decoded_sha256"))
