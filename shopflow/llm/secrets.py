"""Find secrets in texts: by what stands before them, by their form, or by their randomness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.columns import once

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
LEAST_ASSIGNED = 12

CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
KINDS = ["assign", "access", "hex", "entropy"]

WINDOW = 20
CLASSES = [
    ("0123456789abcdefABCDEF", 3.0),
    ("abcdefghijklmnopqrstuvwxyz0123456789", 3.6),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", 3.6),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-", 3.8),
]
"""Characters of a class, smallest class first, and the bits of entropy for each character of
a window that make a string of this class a secret."""

ALLOWED = [
    r"(?i)example|sample|dummy|placeholder|changeme|x{6}|0123456789|abcdefgh",
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}",
    r"^[A-Za-z]+([-_/][A-Za-z]+)*[-_/]?[0-9]{1,4}$",
]
"""Placeholders, dates, and words with a number behind them are no secrets."""


def _spans(kind: str, pattern: str) -> Column:
    """Matches of ``pattern`` as structs of start, rank, end and text, in code points.

    The text between matches and the matches themselves give the positions.
    """
    found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    between = F.split("text", pattern, -1)
    empty = F.array().cast("array<struct<start:int,rank:int,end:int,text:string>>")
    start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))

    def step(state, pair):
        first = state["at"] + F.length(pair["0"])
        end = first + F.length(pair["1"])
        span = F.struct(first.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"),
                        pair["1"].alias("text"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(F.slice(between, 1, F.size(found)), found, lambda a, b: F.struct(a.alias("0"), b.alias("1")))
    return F.when(F.col("text").rlike(pattern), F.aggregate(pairs, start, step, lambda s: s["spans"])).otherwise(empty)


def window_entropy(text: Column, characters: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``window`` characters in a row.

    The counts of ``characters`` are carried from window to window: one character comes in and one
    goes out, and only their two terms c * log2(c) of the entropy change. So time is in proportion to
    the length of the text.
    """
    def term(count):
        return F.when(count > 1, count * F.log2(count)).otherwise(0.0)

    def step(state, at):
        counts, new, old = state["counts"], at["new"], at["old"]
        more, fewer = F.get(counts, new), F.get(counts, old)
        change = term(more + 1) - term(more) + F.when(old >= 0, term(fewer - 1) - term(fewer)).otherwise(0.0)
        total = state["total"] + F.when(new == old, 0.0).otherwise(change)
        moved = F.when(new == old, counts).otherwise(
            F.transform(counts, lambda c, j: F.when(j == new, c + 1).when(j == old, c - 1).otherwise(c)))
        return F.struct(moved.alias("counts"), total.alias("total"),
                        F.when(at["full"], F.least(state["least"], total)).otherwise(state["least"]).alias("least"))

    def highest(given):
        places = F.transform(F.split(given["text"], ""), lambda c: F.instr(given["characters"], c) - 1)
        steps = once(places, lambda places: F.transform(places, lambda new, i: F.struct(
            new.alias("new"), F.coalesce(F.get(places, i - window), F.lit(-1)).alias("old"), (i >= window - 1).alias("full"))))
        start = F.struct(F.array_repeat(F.lit(0), F.length(given["characters"])).alias("counts"), F.lit(0.0).alias("total"),
                         F.lit(float("inf")).alias("least"))
        return F.aggregate(steps, start, step, lambda state: F.log2(F.lit(float(window))) - state["least"] / window)

    return once(F.struct(text.alias("text"), characters.alias("characters")), highest)


def _random(text: Column) -> Column:
    """Whether a candidate has letters and digits, is not on the allow-list, and has a window with
    the entropy that its character class asks for. Only characters of the class are counted."""
    def in_class(value):
        chosen = F.lit(value(CLASSES[-1]))
        for own in reversed(CLASSES[:-1]):
            chosen = F.when(F.translate(text, own[0], "") == "", value(own)).otherwise(chosen)
        return chosen

    enough = window_entropy(text, in_class(lambda c: c[0])) >= in_class(lambda c: c[1])
    mixed = text.rlike("[0-9]") & text.rlike("[A-Za-z]")
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | text.rlike(pattern)
    return F.when(mixed & ~allowed, enough).otherwise(False)


def find_secrets(docs: DataFrame) -> DataFrame:
    """The secrets of each text: ``doc_id`` and ``secrets``, in order of their start.

    A secret has ``start`` and ``end`` (exclusive) in code points, ``kind`` and ``text``. The kinds are
    ``assign`` (a value of 12 or more characters given to a name such as password), ``access`` (an access
    key id), ``hex`` (16 or more hexadecimal digits) and ``entropy`` (a random-looking string that
    overlaps none of the others). A null text has none, and repeated rows each get their own result.
    """
    long_enough = F.filter(_spans("assign", ASSIGNED), lambda s: F.length(
        F.regexp_extract(s["text"], ASSIGNED, 2)) >= LEAST_ASSIGNED)
    known = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")) \
        .select("*", F.concat(long_enough, _spans("access", ACCESS_KEY), _spans("hex", HEX)).alias("known"))
    added = F.filter(_spans("entropy", CANDIDATE), lambda s: ~F.exists(
        "known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])) & _random(s["text"]))
    kinds = F.array(*map(F.lit, KINDS))
    return known.select("doc_id", F.sort_array(F.concat("known", added)).alias("spans")) \
        .select("doc_id", F.transform("spans", lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), F.get(kinds, s["rank"]).alias("kind"),
            s["text"].alias("text"))).alias("secrets"))


def secret_counts(docs: DataFrame) -> DataFrame:
    """Counts of the secrets of each document by kind, and where they are, without their text."""
    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_secrets(docs).select(
        "doc_id", *map(counted, KINDS), F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "entropy")), 256)
        .alias("base_sha256"), listed("secrets").alias("spans"))
