"""Delete passages that an earlier document, or the same one, already has.

Texts are cut into lines: after line breaks and the ends of sentences, and in long ones after words with
certain last letters. So cuts depend on the sentence they are in only, and fall alike inside a passage
wherever it stands. Of any two neighbouring lines, the one with the smallest hash begins a fingerprint: the hash of as
many lines as make 120 characters. Two texts that share a passage therefore share its fingerprints.
Each fingerprint is joined to its first occurrence, matches that touch are made one run, and runs are
extended line by line to both sides. A repeated passage of 120 characters and about four lines more,
some 250 characters in prose, is sure to be found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.columns import once
from shopflow.llm.storage import stored

OTHER_MARKS = "։،؛؟۔।॥၊။።။…、。！，：；？"
FREQUENT = "йяะๆະのは的"
"""Frequent characters at the end of a word, or of scripts that put no spaces between words."""

LINE_END = rf"(?<=[\n.;:!?[Ѐ-￿&&[{OTHER_MARKS}{FREQUENT}]]])"
LONG_LINE = 80
WORD_END = r"(?<=[ky]\x20)"
"""Letters that many languages have at the end of some words, but not of most."""

LEAST_RUN = 120
"""A repeated run of fewer characters, about 20 words, stays."""

NEIGHBOURS = 2
LINES = (4, 6, 9, 14, 30, 60, 120)
"""A fingerprint has the first of these numbers of lines that makes ``LEAST_RUN`` characters."""

REACH = 16
"""Runs are extended by so many lines at most. Further on there would be another fingerprint."""

PLACE_BITS = 28
BROADCAST_BYTES = 64 << 20
KEY = ["doc_id", "text_hash"]


def _lines(text: str) -> Column:
    """The lines of a text. Only long ones are also cut within a sentence."""
    return F.flatten(F.transform(F.split(text, LINE_END, -1), lambda line: F.when(
        F.octet_length(line) > LONG_LINE, F.split(line, WORD_END, -1)).otherwise(F.array(line))))


def _hash(line: Column) -> Column:
    """Spaces at either end of a line do not count."""
    return F.xxhash64(F.trim(line))


def _short(hashed: Column) -> Column:
    return hashed.bitwiseAND(F.lit(2**31 - 1)).cast("int")


def _fingerprints(lines: Column, hashes: Column) -> Column:
    """``mark``, ``first`` line and ``end`` of the fingerprints of a text.

    Lines that repeat within a fingerprint, as in tables of numbers, make none: a third must be different.
    """
    def window(key):
        first = key.bitwiseAND(F.lit(2**PLACE_BITS - 1)).cast("int")
        size = F.lit(None).cast("int")
        for n in reversed(LINES):
            size = F.when(F.octet_length(F.array_join(F.slice(lines, first + 1, F.lit(n)), "")) >= LEAST_RUN, n).otherwise(size)
        return once(F.slice(hashes, first + 1, F.coalesce(size, F.lit(0))), lambda own: F.when(
            F.size(F.array_distinct(own)) * 3 > F.size(own),
            F.struct(F.xxhash64(own).alias("mark"), first.alias("first"), (first + F.size(own)).alias("end"))))

    # The place in the lower bits parts equal hashes, and tells where the smallest one stands.
    keys = F.transform(hashes, lambda h, i: h.bitwiseAND(F.lit(-2**PLACE_BITS)).bitwiseOR(i.cast("long")))
    smallest = once(keys, lambda keys: F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(keys) - NEIGHBOURS + 1, F.lit(1))),
        lambda i: F.array_min(F.slice(keys, i, F.lit(NEIGHBOURS))))))
    return F.array_compact(F.transform(smallest, window))


def _hashed(docs: DataFrame) -> DataFrame:
    """Each text's fingerprints, and a short hash of each line to extend matches by."""
    texts = docs.where("text is not null").select("doc_id", F.hash("text").alias("text_hash"), _lines("text").alias("lines"))
    found = once(F.col("lines"), lambda lines: once(F.transform(lines, _hash), lambda hashes: F.struct(
        F.transform(hashes, _short).alias("hashes"), _fingerprints(lines, hashes).alias("marks"))))
    return texts.select(*KEY, found.alias("found")).select(*KEY, "found.*")


def _matches(marks: DataFrame) -> DataFrame:
    """Fingerprints that occurred before, each with its first occurrence ``origin``, which it does not overlap."""
    origins = marks.groupBy("mark").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(*KEY, "first", "end")).alias("origin")) \
        .where("n > 1").drop("n")
    same = F.col("doc_id").eqNullSafe(F.col("origin.doc_id")) & (F.col("text_hash") == F.col("origin.text_hash"))
    return marks.join(origins, "mark").where(~same | (F.col("first") >= F.col("origin.end"))).drop("mark")


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Runs of lines that occurred before: ``doc_id``, ``text_hash`` and ``runs``.

    A run goes from line ``first`` to before ``end``. ``before`` and ``after`` have short hashes of the lines
    around its first occurrence, from the run outwards.
    """
    hashed = stored(_hashed(docs), "line-hashes")
    order = Window.partitionBy(*KEY).orderBy("first", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    runs = _matches(hashed.select(*KEY, F.inline("marks"))) \
        .withColumn("apart", F.coalesce(F.col("first") > reached, F.lit(True)).cast("int")) \
        .withColumn("run", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, 0))) \
        .groupBy(*KEY, "run").agg(
            F.min(F.struct("first", "origin")).alias("left"), F.max(F.struct("end", "origin")).alias("right"))
    def side(leading, name, place):
        return F.struct(F.lit(leading).alias("leading"), F.col(f"{name}.{place}").alias("at"),
                        F.col(f"{name}.origin").alias("origin"), F.col(f"{name}.origin.{place}").alias("place"))

    # Both ends of a run look up the lines around their own first occurrence.
    ends = runs.select(*KEY, "run", F.inline(F.array(side(True, "left", "first"), side(False, "right", "end"))))
    sources = hashed.select(F.col("doc_id").alias("source_id"), F.col("text_hash").alias("source_hash"), "hashes").distinct()
    start = F.greatest(F.col("place") - REACH, F.lit(0))
    around = F.when(F.col("leading"), F.reverse(F.slice("hashes", start + 1, F.col("place") - start))) \
        .otherwise(F.slice("hashes", F.col("place") + 1, F.lit(REACH)))
    sides = ends.join(sources, (F.col("origin.text_hash") == F.col("source_hash"))
                      & F.col("origin.doc_id").eqNullSafe(F.col("source_id"))) \
        .select(*KEY, "run", "leading", F.struct("at", around.alias("lines")).alias("side"))
    one_run = sides.groupBy(*KEY, "run").agg(F.max(F.when(F.col("leading"), F.col("side.at"))).alias("first"),
                                             F.max(F.when(~F.col("leading"), F.col("side.at"))).alias("end"),
                                             F.first(F.when(F.col("leading"), F.col("side.lines")), True).alias("before"),
                                             F.first(F.when(~F.col("leading"), F.col("side.lines")), True).alias("after"))
    return one_run.groupBy(*KEY).agg(F.sort_array(F.collect_list(F.struct("first", "end", "before", "after"))).alias("runs"))


def _without(lines: Column, runs: Column) -> Column:
    """The text of the lines that are in no run, each run extended as far as the lines around it agree."""
    def agreeing(around, line_at):
        other = F.array_position(F.transform(around, lambda h, i: F.coalesce(_short(_hash(line_at(i))) == h, F.lit(False))), False)
        return F.when(other == 0, F.size(around)).otherwise(other - 1).cast("int")

    def extended(run, i):
        following = F.coalesce(F.get(runs, i + 1)["first"], F.size(lines))
        return F.struct(
            (run["first"] - agreeing(run["before"], lambda j: F.get(lines, run["first"] - 1 - j))).alias("first"),
            F.least(run["end"] + agreeing(run["after"], lambda j: F.get(lines, run["end"] + j)), following).alias("end"))

    def kept(runs):
        def between(i):
            start = F.coalesce(F.get(runs, i - 1)["end"], F.lit(0))
            stop = F.coalesce(F.get(runs, i)["first"], F.size(lines))
            return F.array_join(F.slice(lines, start + 1, F.greatest(stop - start, F.lit(0))), "")
        return F.array_join(F.transform(F.sequence(F.lit(0), F.size(runs)), between), "")

    return once(F.transform(runs, extended), kept)


def without_repeated_lines(docs: DataFrame, keep_emptied: bool = True) -> DataFrame:
    """Take out of ``text`` every run of lines, of 120 characters or more, that occurred before.

    Before means in a document with a smaller doc_id, or further up in the same one without overlap; so
    the first occurrence of everything stays, also of text that repeats itself. All other characters of
    the text stay as they are, and so do all other columns. Rows of whose text only white space is left go
    unless ``keep_emptied``. Null texts stay null. Rows equal in doc_id and text count as one document, and null comes before any
    doc_id. An empty table stays empty.
    """
    runs = stored(repeated_runs(docs), "line-runs").withColumnsRenamed({"doc_id": "run_id", "text_hash": "run_hash"})
    size = runs.agg(F.sum(F.expr("64 + aggregate(runs, 0, (n, r) -> n + 96 + 4 * (size(r.before) + size(r.after)))"))).first()[0]
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    same = (F.hash("row.text") == F.col("run_hash")) & F.col("row.doc_id").eqNullSafe(F.col("run_id"))
    text = F.when(F.col("runs").isNull(), F.col("row.text")) \
        .otherwise(once(_lines("row.text"), lambda lines: _without(lines, F.col("runs"))))
    found = rows.join(F.broadcast(runs) if (size or 0) <= BROADCAST_BYTES else runs, same, "left") \
        .select("row", F.col("runs").isNotNull().alias("cut"), F.explode_outer(F.array(text)).alias("left"))
    if not keep_emptied:
        found = found.where(~F.col("cut") | F.col("left").rlike(r"\S"))
    return found.select(*[(F.col("left") if name == "text" else F.col("row")[name]).alias(name) for name in docs.columns])
