"""Repair the structure of chat transcripts: after an optional system turn, user and assistant alternate.

Blank and repeated turns always go. Every other turn is kept, gets the role of its place, or goes, and
turns with an empty text may be put in. The cheapest way is found by aligning the turns with every
possible length of the pattern. All lengths share one table, which counts what is left of the pattern,
not what is used of it. A plain repair bounds the cost from above, and so how far the number of turns
in the result can be from the number of turns without a fault: only this band of the table is filled.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE, REROLE, INSERT, TRUNCATED = 2, 1, 5, 5
"""What an edit costs, and what a truncated turn costs that stays."""

SYSTEM, USER, ASSISTANT, OTHER = range(4)
SOUND, CUT_SHORT, MUST_GO = range(3)
NEVER = 1 << 29

SOLID = r"[^\x20\x09-\x0D]"
SUMMARY = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
           "audit string, repaired_sha256 string")
TURNS = "conv_id long, position long, edit string, turn long, role string, text string"


def _plain_cost(roles: np.ndarray, states: np.ndarray) -> int:
    """The cost of deleting every turn that has a fault or does not go on with the pattern."""
    kept, wanted = 0, USER
    for role in roles[states == SOUND].tolist():
        if role == wanted or (role == SYSTEM and not kept):
            kept += 1
            wanted = ASSISTANT if wanted == USER and role != SYSTEM else USER
    return DELETE * (len(roles) - kept + 2)  # up to two more go where what was kept is no whole pattern


def _row_costs(role: int, state: int, odd: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cost of a turn as it is, and with another role, where so many turns of the pattern are left.

    The pattern ends with an assistant, so an odd number is left before one.
    """
    fits = odd if role == ASSISTANT else ~odd if role == USER else np.zeros(len(odd), bool)
    extra = {SOUND: 0, CUT_SHORT: TRUNCATED, MUST_GO: NEVER}[state]
    return np.where(fits, extra, NEVER), np.where(fits, NEVER, extra + REROLE)


class _Table:
    """``row(i)[k]``: the least cost of making k more turns of the pattern from the turns from i on.

    Only every so manieth row is kept, the others are computed again in order, so the memory grows
    with the root of the number of turns.
    """

    def __init__(self, roles: np.ndarray, states: np.ndarray):
        n = len(roles)
        self.roles, self.states = roles, states
        self.left = np.append(np.cumsum((states == SOUND)[::-1])[::-1], 0)  # sound turns from i on
        slack = _plain_cost(roles, states) - DELETE * int((states != SOUND).sum())
        # A turn less than the sound ones costs 2; one more costs 5, or 3 more than deleting a truncated one.
        self.below, self.width = slack // DELETE + 1, slack // DELETE + slack // (TRUNCATED - DELETE) + 3
        self.step = math.isqrt(n) + 1
        row = np.where(self.counts(n) >= 0, INSERT * self.counts(n), NEVER)
        self.kept, self.block = {n: row}, (n, n, [row])
        self.whole = np.full(n + 1, NEVER, np.int64)  # the least cost of whole pairs from the turns from i on
        for i in range(n, -1, -1):
            if i < n:
                row = self.before(i, row)
            if i % self.step == 0:
                self.kept[i] = row
            counts = self.counts(i)
            self.whole[i] = row[(counts >= 2) & (counts % 2 == 0)].min(initial=NEVER)

    def counts(self, i: int) -> np.ndarray:
        """The numbers of turns left that row i has costs for."""
        return np.arange(self.width) + self.left[i] - self.below

    def at(self, i: int, counts: np.ndarray) -> np.ndarray:
        """Costs of row i for some numbers of turns left."""
        place = counts - self.left[i] + self.below
        inside = (place >= 0) & (place < self.width) & (counts >= 0)
        return np.where(inside, self.row(i)[np.clip(place, 0, self.width - 1)], NEVER)

    def before(self, i: int, row: np.ndarray) -> np.ndarray:
        """Row i from row i + 1."""
        counts = self.counts(i)
        edge = np.full(1, NEVER, np.int64)
        same, fewer = (np.append(row[1:], edge), row) if self.states[i] == SOUND else (row, np.append(edge, row[:-1]))
        keep, rerole = _row_costs(self.roles[i], self.states[i], counts % 2 == 1)
        best = np.minimum(same + DELETE, fewer + np.minimum(keep, rerole))
        best[counts < 0] = NEVER
        steps = INSERT * np.arange(len(row))
        return np.minimum(np.minimum.accumulate(best - steps) + steps, NEVER)

    def row(self, i: int) -> np.ndarray:
        first, last, rows = self.block
        if not first <= i <= last:
            first, last = i, min(len(self.roles), (i // self.step + 1) * self.step)
            rows = [self.kept[last]]
            for j in range(last - 1, first - 1, -1):
                rows.append(self.before(j, rows[-1]))
            self.block = first, last, rows = first, last, rows[::-1]
        return rows[i - first]


def align(roles: bytes, states: bytes) -> tuple[int, str]:
    """Cost and edits of the cheapest repair: a letter for each turn and each insertion, in order.

    K keeps a turn, R gives it another role, D deletes and I inserts one. Of equally cheap repairs
    the one whose letters come first in the alphabet is taken, whatever length of the pattern it has:
    all that begin alike are followed together.
    """
    role, state = np.frombuffer(roles, np.uint8), np.frombuffer(states, np.uint8)
    n, table = len(role), _Table(np.frombuffer(roles, np.uint8), np.frombuffer(states, np.uint8))
    # With a system turn first: everything before it goes, it stays, and whole pairs follow.
    led = np.full(n + 1, NEVER, np.int64)
    for i in range(n - 1, -1, -1):
        stays = role[i] == SYSTEM and state[i] != MUST_GO
        led[i] = min(led[i + 1] + DELETE, table.whole[i + 1] + TRUNCATED * int(state[i]) if stays else NEVER)
    counts = table.counts(0)
    counts = counts[(counts >= 0) & (counts % 2 == 0)]
    cost = min(int(table.at(0, counts).min(initial=NEVER)), int(led[0]))
    counts, leading = counts[table.at(0, counts) == cost], led[0] == cost
    edits, i, left = [], 0, cost
    while i < n or counts.any():
        if i < n:
            gone = counts[table.at(i + 1, counts) + DELETE == left]
            if len(gone) or (leading and led[i + 1] + DELETE == left):
                leading = leading and led[i + 1] + DELETE == left
                edits.append("D")
                counts, i, left = gone, i + 1, left - DELETE
                continue
        put = counts[(counts > 0) & (table.at(i, counts - 1) + INSERT == left)]
        if len(put):
            edits.append("I")
            counts, left, leading = put - 1, left - INSERT, False
            continue
        extra = TRUNCATED * int(state[i])
        keep, rerole = _row_costs(role[i], state[i], counts % 2 == 1)
        after = table.at(i + 1, counts - 1)
        kept = counts[after + keep == left] - 1
        if leading and role[i] == SYSTEM and table.whole[i + 1] + extra == left:
            pairs = table.counts(i + 1)
            pairs = pairs[(pairs >= 2) & (pairs % 2 == 0)]
            kept = np.union1d(kept, pairs[table.at(i + 1, pairs) == left - extra])
        if len(kept):
            edits.append("K")
            counts, left = kept, left - extra
        else:
            edits.append("R")
            counts, left = counts[after + rerole == left] - 1, left - extra - REROLE
        i, leading = i + 1, False
    return cost, "".join(edits)


def _ordered(turns: DataFrame) -> DataFrame:
    """Every conversation's rows twice, in order: first what the alignment needs, then the texts.

    So a worker can read a conversation of any length as a stream, and never holds its texts.
    """
    text = F.coalesce("text", F.lit(" "))
    role = F.coalesce("role", F.lit(" "))
    last = F.regexp_extract(text, rf"(?s)({SOLID})[\x20\x09-\x0D]*\z", 1)
    initial = F.substring(role, 1, 1)
    code = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(OTHER)
    state = F.when(last == "", MUST_GO).when(last.isin(".", "!", "?"), SOUND).otherwise(CUT_SHORT)
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text")) \
        .repartition("conv_id").withColumn("reading", F.explode(F.array(F.lit(0), F.lit(1)))) \
        .sortWithinPartitions("conv_id", "reading", F.col("turn").asc_nulls_first(), "role", "text")
    first = F.col("reading") == 0
    return rows.select("conv_id", "reading", "turn", F.when(first, code).alias("code"), F.when(first, state).alias("state"),
                       F.when(first, F.xxhash64("role", "text")).alias("mark"),
                       F.when(first, F.xxhash64("text", "role")).alias("other_mark"),
                       F.when(~first, F.col("role")).alias("role"), F.when(~first, F.col("text")).alias("text"))


class _Conversation:
    """What is known of one conversation while its rows go by."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.columns, self.edits = conv_id, [], None

    def add(self, batch: pa.RecordBatch) -> None:
        names = ["code", "state", "mark", "other_mark"]
        self.columns.append([batch.column("turn")] + [batch.column(name).to_numpy(zero_copy_only=False) for name in names])

    def solve(self, align_short) -> None:
        """Align the turns, once all of them have been seen."""
        turns = pa.chunked_array([c[0] for c in self.columns]).drop_null().unique().to_pylist()
        role, state, mark, other = (np.concatenate([c[i] for c in self.columns]) for i in range(1, 5))
        order = np.lexsort((other, mark))  # stable, so the first of equal rows stays the first
        again = np.zeros(len(role), bool)
        again[order[1:]] = (np.diff(mark[order]) == 0) & (np.diff(other[order]) == 0)
        blank = state == MUST_GO
        again &= ~blank
        state = np.where(again, MUST_GO, state).astype(np.uint8)
        find = align_short if len(role) <= 64 else align
        cost, self.audit = find(role.astype(np.uint8).tobytes(), state.tobytes())
        legal = np.isin(role[:-1] * 4 + role[1:], [SYSTEM * 4 + USER, USER * 4 + ASSISTANT, ASSISTANT * 4 + USER])
        self.summary = [max(turns) - min(turns) + 1 - len(turns) if turns else 0, int(blank.sum()), int(again.sum()),
                        int((state == CUT_SHORT).sum()), int((~legal).sum()), cost, self.audit]
        left = len(self.audit) - self.audit.count("D")
        self.columns, self.edits, self.position, self.left = [], iter(self.audit), 0, left
        self.sha, self.begun = hashlib.sha256(), False

    def repaired(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        """The turns of the result that the given rows make, each with its edit."""
        for turn, role, text in rows:
            yield from self.inserted()
            edit, self.ahead = self.ahead, None
            if edit != "D":
                yield self.put(edit, turn, role, text)

    def inserted(self) -> Iterator[tuple]:
        """The insertions before the next turn; its own edit is then ``ahead``."""
        self.ahead = next(self.edits, None)
        while self.ahead == "I":
            yield self.put("I", None, "", "")
            self.ahead = next(self.edits, None)

    def put(self, edit: str, turn: int | None, role: str, text: str) -> tuple:
        if edit != "K":
            role = "assistant" if self.left % 2 else "user"
        self.sha.update(f"{chr(10) if self.position else ''}{role}:{text}".encode())
        self.position += 1
        self.left -= 1
        return self.conv_id, self.position - 1, edit, turn, role, text


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Conversation, list[tuple]]]:
    """Each conversation with some turns of its result, again and again; lastly with None."""
    current, align_short = None, lru_cache(50_000)(align)  # many short ones have the same roles and faults
    for batch in batches:
        ids, reading = batch.column("conv_id"), batch.column("reading").to_numpy()
        known = ids.fill_null(0).to_numpy()
        missing = ids.is_null().to_numpy(zero_copy_only=False)
        edges = np.flatnonzero((np.diff(known) != 0) | (np.diff(missing.astype(np.int8)) != 0) | (np.diff(reading) != 0)) + 1
        for first, last in zip([0, *edges], [*edges, len(known)]):
            if first == last:
                continue
            part, conv_id = batch.slice(first, last - first), ids[first].as_py()
            if reading[first] == 0:
                if current is None or current.edits is not None:
                    if current:
                        yield current, [*current.inserted()]
                        yield current, None
                    current = _Conversation(conv_id)
                current.add(part)
            else:
                if current.edits is None:
                    current.solve(align_short)
                rows = zip(*(part.column(name).to_pylist() for name in ("turn", "role", "text")))
                yield current, [*current.repaired(rows)]
    if current:
        yield current, [*current.inserted()]
        yield current, None


def _schema(text: str) -> pa.Schema:
    types = {"long": pa.int64(), "string": pa.string()}
    return pa.schema([(name, types[kind]) for name, kind in (column.split() for column in text.split(", "))])


def _batches(rows: Iterator[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    columns = _schema(schema)
    for part in batched(rows, 2000):
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*part), columns.types)], schema=columns)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of every conversation after its repair, numbered by ``position`` from 0.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not read. Its rows
    count in order of turn, nulls first, then of role and text. Nulls in role and text count as one
    space. ``edit`` is K for a turn as it was, R for one with a new role and I for an inserted one. Rows
    without conv_id are one conversation. An empty table gives an empty one.
    """
    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((row for _, rows in _conversations(batches) for row in rows or ()), TURNS)
    return _ordered(turns).mapInArrow(repair, TURNS)


def conversation_audits(turns: DataFrame) -> DataFrame:
    """What was wrong with each conversation of ``turns``, and its cheapest repair.

    ``gaps`` counts missing turn numbers. ``blank``, ``duplicate`` and ``truncated`` count turns by their
    first fault: no visible character, role and text as of an earlier turn, no full stop, question or
    exclamation mark at the end. ``illegal`` counts neighbours whose roles cannot follow each other.
    ``cost`` and ``audit`` are those of ``align``. ``repaired_sha256`` is the checksum of the repaired turns,
    as ``role:text`` lines. Rows are read as in ``repaired_turns``.

    The checksum needs a conversation's texts in order, so one task reads each conversation, as a stream.
    """
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(((c.conv_id, *c.summary, c.sha.hexdigest()) for c, rows in _conversations(batches)
                         if rows is None), SUMMARY)
    return _ordered(turns).mapInArrow(summarise, SUMMARY)
