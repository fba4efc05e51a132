"""Near-duplicate embeddings by binary codes of randomly rotated vectors.

Each unit vector is rotated at random and reduced to the signs of its coordinates, together
with a correction factor: how far the signs' direction is from the vector's own.  The product
of one vector's signs with another vector, divided by the factor, is an unbiased estimate of
their cosine, and the factor also gives a confidence bound.  Only pairs whose bound reaches the
threshold are recomputed, in double precision, and only those results decide.

Codes also choose the pairs to look at: vectors meet in buckets that agree on a few signs.  The
number of signs grows with the logarithm of the table, so buckets keep their size, and there
are as many tables of buckets as it takes to find a pair at the threshold with the probability
``RECALL``; closer pairs are found more surely.  A pair is counted in the first bucket that it
shares, so no pair leaves a task: tasks put out the number of links of each vector and a
spanning forest.  Large buckets are compared in blocks, spread over tasks.

Defined results: vectors that are null, empty or zero, or hold a null, NaN or infinite
component, link with nothing, and so do vectors of different length; equal vectors are linked
and searched once; rows that repeat an id and its vector count as one vector; other columns
are ignored.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsift.llm.texts import read_table, stored
from formsift.operators.components import connected_components

COSINE = 0.95
RECALL = 0.998
BUCKET_VECTORS = 64     # vectors that share a bucket by chance, about
BLOCK_VECTORS = 2048    # vectors of a bucket that one task takes on each side
BOUND = 4.5             # width of the confidence bound, in standard errors


@lru_cache(maxsize=64)
def rotation(dimensions: int, number: int) -> np.ndarray:
    """The ``number``-th random rotation of this many dimensions."""
    q, r = np.linalg.qr(np.random.default_rng([dimensions, number]).normal(size=(dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def table_shape(vectors: int) -> tuple[int, int]:
    """Signs for each bucket, and tables of buckets, for a number of distinct vectors."""
    bits = max(4, math.ceil(math.log2(max(vectors, 1) / BUCKET_VECTORS + 1)))
    together = (1 - math.acos(COSINE) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - RECALL) / math.log(1 - together))


def _unit(raw: list[bytes]) -> np.ndarray:
    vectors = np.frombuffer(b"".join(raw), "<f4").reshape(len(raw), -1).astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # no overflow, no underflow
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _raw_batches(batches):
    """Vectors as little-endian 32-bit floats; null where a vector links with nothing."""
    for batch in batches:
        column = batch.column("embedding")
        offsets, values = column.offsets.to_numpy(), column.values
        flat = values.to_numpy(zero_copy_only=False).astype("<f4")
        fine = np.concatenate([[0], np.cumsum(np.isfinite(flat) & values.is_valid().to_numpy(
            zero_copy_only=False))])
        some = np.concatenate([[0], np.cumsum(flat != 0)])
        a, b = offsets[:-1], offsets[1:]
        good = (column.is_valid().to_numpy(zero_copy_only=False) & (fine[b] - fine[a] == b - a)
                & (some[b] > some[a]))
        raw = [flat[i:j].tobytes() if g else None for i, j, g in zip(a, b, good)]
        yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(raw, pa.binary())],
                                         ["vec_id", "raw"])


def _key_batches(bits: int, tables: int):
    """Adds the bucket of each table to distinct vectors."""
    def run(batches):
        for batch in batches:
            raw = batch.column("raw").to_pylist()
            sizes = np.array([len(r) // 4 for r in raw])
            keys = np.zeros((len(raw), tables), np.int64)
            for d in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == d)
                unit = _unit([raw[i] for i in rows])
                signs = np.hstack([unit @ rotation(d, r) > 0 for r in range(-(-bits * tables // d))])
                signs = signs[:, :bits * tables].reshape(len(rows), tables, bits)
                keys[rows] = (signs << np.arange(bits)).sum(axis=2) * 65536 + d % 65536
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(list(keys), pa.list_(pa.int64()))], [*batch.schema.names, "keys"])
    return run


def close_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs of unit vectors with a cosine of at least ``COSINE``."""
    d = left.shape[1]
    turn = rotation(d, 0)
    rotated = left @ turn
    factor = np.abs(rotated).sum(axis=1) / math.sqrt(d)
    signs = np.where(rotated > 0, 1, -1).astype(np.float32) / (math.sqrt(d) * factor[:, None])
    estimate = signs.astype(np.float32) @ (right @ turn).astype(np.float32).T
    error = BOUND * np.sqrt(np.maximum(1 - factor ** 2, 0)) / factor / math.sqrt(max(d - 1, 1))
    i, j = np.nonzero(estimate >= (COSINE - 1e-4 - error)[:, None])
    exact = np.concatenate([np.einsum("nd,nd->n", left[i[s:s + 100_000]], right[j[s:s + 100_000]])
                            for s in range(0, len(i), 100_000)] or [np.zeros(0)])
    return i[exact >= COSINE], j[exact >= COSINE]


def _local_roots(count: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The first position that each position is connected with."""
    label = np.arange(count)
    while True:
        new = label.copy()
        np.minimum.at(new, i, label[j])
        np.minimum.at(new, j, label[i])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _compare_bucket(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Links within one pair of blocks of one bucket: counts, and a spanning forest."""
    table, _, first, second = key
    rows = rows.sort_values("id", ignore_index=True)
    unit, keys = _unit(rows["raw"].tolist()), np.stack(rows["keys"].to_numpy())
    a, b = (np.flatnonzero(rows["block"].to_numpy() == x) for x in (first, second))
    found_i, found_j = [], []
    for s in range(0, len(a), 256):
        i, j = close_pairs(unit[a[s:s + 256]], unit[b])
        i, j = a[s:s + 256][i], b[j]
        fresh = (i < j) if first == second else np.ones(len(i), bool)
        fresh[fresh] = ~(keys[i[fresh], :table] == keys[j[fresh], :table]).any(axis=1)
        found_i.append(i[fresh])
        found_j.append(j[fresh])
    i, j = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (found_i, found_j))
    copies = rows["copies"].to_numpy()
    links = (np.bincount(i, copies[j], len(rows)) + np.bincount(j, copies[i], len(rows))).astype(np.int64)
    ids, held = rows["id"].to_numpy(), links > 0
    return pd.DataFrame({"id": ids[held], "links": links[held],
                         "root": ids[_local_roots(len(rows), i, j)][held]})


def embedding_groups(vectors: DataFrame) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors(vec_id, embedding)``."""
    rows = stored(vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                                 F.col("embedding").cast("array<float>").alias("embedding"))
                  .mapInArrow(_raw_batches, "vec_id long, raw binary"), "vectors")
    known = rows.where("raw is not null and vec_id is not null").distinct()
    distinct = stored(known.groupBy("raw").agg(F.min("vec_id").alias("id"),
                                               F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    bits, tables = table_shape(distinct.count())
    keyed = stored(distinct.mapInArrow(
        _key_batches(bits, tables), "raw binary, id long, copies long, keys array<long>"), "vector-codes")
    members = keyed.select("id", F.posexplode("keys").alias("table", "bucket"))
    crowds = members.groupBy("table", "bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(
        "table", "bucket", F.ceil(F.col("n") / BLOCK_VECTORS).cast("int").alias("blocks"))
    placed = (keyed.select("*", F.posexplode("keys").alias("table", "bucket"))
                   .join(crowds, ["table", "bucket"])
                   .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
                   .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                   .withColumn("first", F.least("block", "other"))
                   .withColumn("second", F.greatest("block", "other")))
    links = stored(placed.select("table", "bucket", "first", "second", "block", "id", "copies", "raw", "keys")
                   .groupBy("table", "bucket", "first", "second")
                   .applyInPandas(_compare_bucket, "id long, links long, root long"), "vector-links")
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    # Distinct vectors may share an id; that ties them as well.
    groups = connected_components(links.select("id", "root").distinct(), "id", "root")
    named = (distinct.join(counts, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
                     .select("raw", F.coalesce("component", "id").alias("component_id"),
                             (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(named, "raw", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))


def linked_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """How many near copies each embedding has, and which one stands for its group."""
    return embedding_groups(read_table(spark, root, "embeddings"))
