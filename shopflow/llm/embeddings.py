"""Near-duplicate vectors by binary codes from iterative quantisation.

A rotation is learned that makes the signs of the rotated components keep as much of each vector
as they can. Parts of these sign codes are keys of several hash tables; vectors that share a key
are compared by their original components. Vectors are only compared within a label.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.graph import connected_components
from shopflow.llm.storage import stored

LEAST_COSINE = 0.93
TRAINING_VECTORS = 20_000
"""The rotations are learned from at most so many vectors."""

KEY_MEMBERS = 512
MISSED = 0.002
BLOCK = 1024
LEARNING_TURNS = 30


def learn_rotation(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Iterative quantisation: turn the data so that it lies near the corners of a cube.

    It alternates between the nearest corner of each vector and the rotation that brings the
    vectors closest to these corners.
    """
    size = vectors.shape[1]
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]
    for _ in range(LEARNING_TURNS if len(vectors) else 0):
        corners = np.where(vectors @ rotation >= 0, 1.0, -1.0)
        u, _, vt = np.linalg.svd(vectors.T @ corners)
        rotation = u @ vt
    return rotation


def centred_angles(vectors: np.ndarray, mean: np.ndarray, least: float) -> np.ndarray:
    """The angle, seen from ``mean``, between each vector and one at the least cosine from it.

    Vectors with a large common part lie close around their mean, which widens these angles.
    """
    aside = np.random.default_rng(0).normal(size=vectors.shape)
    aside -= (aside * vectors).sum(axis=1, keepdims=True) * vectors
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    a, b = vectors - mean, least * vectors + math.sqrt(1 - least ** 2) * aside - mean
    lengths = np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1)
    return np.arccos(np.clip((a * b).sum(axis=1) / np.maximum(lengths, 1e-12), -1, 1))


def plan_tables(members: int, size: int, angles: np.ndarray) -> tuple[int, int]:
    """Bits in a key and number of tables, for a label with ``members`` vectors of ``size``.

    The number of tables is such that pairs at these ``angles`` miss all of them with the stated
    small chance. Keys grow with the data, but not where shorter ones, which need fewer tables,
    cost less. Without bits, one table compares all vectors of a label.
    """
    most = max(2, min(size, math.ceil(math.log2(max(members, 1) / KEY_MEMBERS + 1))))
    best, plan = members + KEY_MEMBERS, (0, 1)
    for bits in range(1, most + 1):
        apart = 1 - (1 - angles / math.pi) ** bits
        cost = members / 2 ** bits + KEY_MEMBERS  # of a table, for each vector
        missed, tables = apart.copy(), 1
        while missed.mean() > MISSED and tables * cost < best:
            missed *= apart
            tables += 1
        if tables * cost < best:
            best, plan = tables * cost, (bits, tables)
    return plan


def _tables(bits: int, count: int, mean: np.ndarray, rotations: list[np.ndarray]):
    """A column function: the key of a vector in each table, as an array."""
    def keys(column: pa.Array) -> pa.Array:
        if not len(column):
            return pa.array([], pa.list_(pa.int64()))
        x = column.flatten().to_numpy().reshape(len(column), -1) - mean
        signs = np.concatenate([x @ r >= 0 for r in rotations], axis=1)
        per = len(mean) // max(bits, 1)  # tables that one rotation gives
        parts = [signs[:, t // per * len(mean) + t % per * bits:][:, :bits] for t in range(count)]
        values = np.stack([p @ (1 << np.arange(bits, dtype=np.int64)) for p in parts], axis=1)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(column) + 1, dtype=np.int32) * count),
                                        pa.array(values.ravel()))
    return F.arrow_udf(keys, "array<bigint>")


def _compare(least: float):
    """Compare the members of one key, or two blocks of them: how much weight each vector is
    linked with, and the smallest vector that it reaches by these links."""
    def compare(table: pa.Table) -> pa.Table:
        node, weight = table["node"].to_numpy(), table["weight"].to_numpy()
        vectors = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(node), -1)
        keys = table["keys"].combine_chunks().flatten().to_numpy().reshape(len(node), -1)
        side, number = table["side"].to_numpy(), table["table"][0].as_py()
        left = np.flatnonzero(side <= 1)
        right = np.flatnonzero(side != 1)
        close = vectors[left] @ vectors[right].T >= least
        close &= node[left][:, None] != node[right]
        a, b = np.nonzero(close)
        a, b = left[a], right[b]
        first = ~(keys[a, :number] == keys[b, :number]).any(axis=1)  # else an earlier table has the pair
        a, b = a[first], b[first]
        if (side > 0).any():  # two blocks: each pair came up once
            a, b = np.concatenate([a, b]), np.concatenate([b, a])
        linked = np.bincount(a, weight[b], minlength=len(node)).astype(np.int64)
        reached, before = node.copy(), None
        while before is None or (reached != before).any():
            before = reached.copy()
            np.minimum.at(reached, a, before[b])
        chosen = linked > 0
        return pa.table({"node": node[chosen], "linked": linked[chosen], "reached": reached[chosen]})
    return compare


def near_duplicate_vectors(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """Link vectors of one label whose cosine is ``least`` or more.

    ``vectors`` has ``vec_id``, ``embedding`` (an array of numbers) and ``label``; other columns
    are ignored. Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked with it
    directly), ``component_id`` (the smallest vec_id that links lead to, itself included) and
    ``kept`` (it is that vector). Linked with nothing are rows without label, and vectors that are
    null, zero, of another size than most, or have a null or non-finite component. No link is
    reported below ``least``; a link is missed with a small chance, set by ``MISSED``. Equal
    vectors are compared once and counted as often as they occur.
    """
    spark = vectors.sparkSession
    plain = F.transform(F.col("embedding").cast("array<double>"), lambda x: x + F.lit(0.0))  # -0.0 is 0.0
    norm = F.sqrt(F.aggregate(plain, F.lit(0.0), lambda a, x: a + x * x))
    rows = vectors.select("vec_id", "label", plain.alias("v"), norm.alias("norm")) \
        .withColumn("v", F.when(F.col("label").isNotNull() & (F.col("norm") > 0)
                                & (F.col("norm") < float("inf")), F.col("v")))
    rows = rows.select("vec_id", F.when(F.col("v").isNotNull(), F.xxhash64("label", "v")).alias("node"),
                       "label", F.transform("v", lambda x: x / F.col("norm")).alias("vector"))
    rows = stored(rows, "vectors")
    sizes = rows.where("node is not null").groupBy(F.size("vector").alias("size")).count() \
        .orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"),
                           F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    size = sizes[0]
    rows = rows.withColumn("node", F.when(F.size("vector") == size, F.col("node")))
    distinct = rows.where("node is not null").groupBy("node") \
        .agg(F.count(F.lit(1)).alias("weight"), F.first("label").alias("label"), F.first("vector").alias("vector"))
    distinct = stored(distinct, "distinct-vectors")
    members = distinct.groupBy("label").count().agg(F.max("count")).first()[0]
    sample = distinct.orderBy("node").limit(TRAINING_VECTORS).select("vector").toArrow()["vector"] \
        .combine_chunks().flatten().to_numpy().reshape(-1, size)
    mean = sample.mean(axis=0)
    bits, tables = plan_tables(members, size, centred_angles(sample, mean, least))
    rotations = [learn_rotation(sample - mean, seed) for seed in range(-(-tables // (size // max(bits, 1))))]

    keyed = distinct.withColumn("keys", _tables(bits, tables, mean, rotations)("vector")) \
        .select("*", F.posexplode("keys").alias("table", "key"))
    bucket = ["label", "table", "key"]
    # A key with very many vectors is cut into blocks, and each pair of blocks is a group.
    blocks = keyed.groupBy(*bucket).agg(F.count(F.lit(1)).alias("n")).where("n > 1") \
        .select(*bucket, F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pairs = keyed.join(blocks, bucket).withColumn("own", own).withColumn("other", other) \
        .withColumn("side", F.when(F.col("own") == F.col("other"), 0)
                    .when(F.col("own") < F.col("other"), 1).otherwise(2)) \
        .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
    found = stored(pairs.select("node", "weight", "vector", "keys", "side", *bucket, "low", "high")
                   .groupBy(*bucket, "low", "high")
                   .applyInArrow(_compare(least), "node long, linked long, reached long"), "vector-links")
    components = connected_components(found.select(F.col("node").alias("a"), F.col("reached").alias("b")))
    linked = found.groupBy("node").agg(F.sum("linked").alias("linked"))
    links = distinct.select("node", "weight").join(linked, "node", "left").join(components, "node", "left") \
        .select("node", (F.coalesce("linked", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                F.coalesce("component", "node").alias("component"))
    out = rows.select("vec_id", "node").join(links, "node", "left")
    least_id = out.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("least"))
    return out.join(least_id, "component", "left") \
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                F.coalesce("least", "vec_id").alias("component_id")) \
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
