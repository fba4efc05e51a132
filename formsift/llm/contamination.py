"""Benchmark items inside documents: size-partitioned MinHash containment search.

A short item is a tiny part of a long document, so the two have nearly nothing in common as
sets.  The search therefore works by size.  Items are partitioned by their number of shingles
into classes that double, and for each class a document is read through windows twice as wide
as the class: within a window, an item that is contained makes up at least a quarter of all
shingles, and a MinHash coordinate agrees with that probability.  With ``HASHES`` coordinates
at least one agrees all but surely.  Windows of a wider class are made from those of the
narrower one by taking minima, so a document is hashed once.

Only coordinates that some item has leave the scan: a bit filter of fixed size, whatever the
number of items, tells which.  Candidates are verified by exact containment: the share of the
item's distinct five-word shingles that occur in the document.

Defined results: null, empty and blank texts and items match nothing; an item or text of less
than five words counts as one shingle; repeated documents and items are each reported once per
pair of ids; rows without an id are never reported; other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsift.llm.texts import hash_shingles, mix, read_table, slices, stored, text_bytes

HASHES = 48
CONTAINMENT = 0.75
FILTER_BITS = 1 << 23

_U = np.uint64
_STEPS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | _U(1)


def _coordinate_bits(size_class: int, coordinate: np.ndarray, value: np.ndarray) -> np.ndarray:
    return (mix(value ^ mix(coordinate.astype(np.uint64) + _U(HASHES * size_class)))
            % _U(FILTER_BITS)).astype(np.int64)


def _item_batches(batches):
    """MinHash coordinates of each item, with its size class and filter bit."""
    for batch in batches:
        for start, end in slices(batch.column("text")):
            flat, made = hash_shingles(text_bytes(batch.column("text"), start, end))
            ids, classes, places, values, bits, at = [], [], [], [], [], 0
            for item, n in zip(batch.column("item_id")[start:end].to_pylist(), made.tolist()):
                own = np.unique(flat[at:at + n])
                at += n
                if not n:
                    continue
                size_class = max(0, int(n - 1).bit_length())
                least = (own[:, None] * _STEPS).min(axis=0)
                ids += [item] * HASHES
                classes += [size_class] * HASHES
                places.append(np.arange(HASHES))
                values.append(least.view(np.int64))
                bits.append(_coordinate_bits(size_class, np.arange(HASHES), least))
            join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(classes, pa.int64()), pa.array(join(places)),
                 pa.array(join(values)), pa.array(join(bits))],
                ["item_id", "size_class", "place", "value", "bit"])


def _window_batches(classes: list[int], bit_words: np.ndarray):
    """``(doc_id, size_class, place, value)`` for window coordinates that pass the filter."""
    def run(batches):
        known = np.unpackbits(bit_words.view(np.uint8), bitorder="little").view(bool)
        for batch in batches:
            docs = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for start, end in slices(batch.column("text")):
                flat, made = hash_shingles(text_bytes(batch.column("text"), start, end))
                if not len(flat):
                    continue
                own = np.flatnonzero(made)
                length, size = made[own], 1 << classes[0]
                begin = np.cumsum(length) - length
                blocks = -(-length // size)
                cuts = (np.repeat(begin - (np.cumsum(blocks) - blocks) * size, blocks)
                        + np.arange(blocks.sum()) * size)
                least = np.stack([np.minimum.reduceat(flat * step, cuts) for step in _STEPS])
                found = []
                for size_class in range(classes[0], classes[-1] + 1):
                    if size_class > classes[0]:  # two blocks become one
                        first = np.cumsum(blocks) - blocks
                        halved = (blocks + 1) // 2
                        cuts = (np.repeat(first - 2 * (np.cumsum(halved) - halved), halved)
                                + 2 * np.arange(halved.sum()))
                        least, blocks = np.minimum.reduceat(least, cuts, axis=1), halved
                    if size_class not in classes:
                        continue
                    row = np.repeat(own, blocks)
                    window = least.copy()
                    same = row[:-1] == row[1:]
                    window[:, :-1][:, same] = np.minimum(least[:, :-1], least[:, 1:])[:, same]
                    for k in range(HASHES):
                        hit = np.flatnonzero(known[_coordinate_bits(size_class, np.array([k]), window[k])])
                        found += [(row[h], size_class, k, int(window[k][h].view(np.int64))) for h in hit]
                found = sorted(set(found))
                if found:
                    row, size_class, place, value = (np.array(c, dtype=np.int64) for c in zip(*found))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(docs[start + row], pa.int64(), from_pandas=True), pa.array(size_class),
                         pa.array(place), pa.array(value)], ["doc_id", "size_class", "place", "value"])
    return run


def _containment_batches(batches):
    for batch in batches:
        shares = []
        for start, end in slices(batch.column("text")):
            flat, made = hash_shingles(text_bytes(batch.column("text"), start, end))
            item_flat, item_made = hash_shingles(text_bytes(batch.column("item_text"), start, end))
            a = b = 0
            for n, m in zip(made.tolist(), item_made.tolist()):
                item = np.unique(item_flat[b:b + m])
                shares.append(float(np.isin(item, flat[a:a + n]).mean()) if m else 0.0)
                a, b = a + n, b + m
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("item_id"),
                                          pa.array(shares, pa.float64())],
                                         ["doc_id", "item_id", "containment"])


def contained_items(docs: DataFrame, items: DataFrame, least: float = CONTAINMENT) -> DataFrame:
    """``(doc_id, item_id, containment)`` for every item contained in a document to ``least``."""
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = items.where("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    spark = docs.sparkSession
    sketches = stored(items.mapInArrow(_item_batches, "item_id long, size_class long, place long, "
                                       "value long, bit long"), "item-sketches")
    # The filter is FILTER_BITS wide, however many items there are.
    words = np.zeros(FILTER_BITS // 64, np.int64)
    marks = sketches.groupBy(F.floor(F.col("bit") / 64).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits"))
    for r in marks.toLocalIterator():
        words[r["word"]] = r["bits"]
    classes = sorted(r[0] for r in sketches.select("size_class").distinct().collect())
    schema = "doc_id long, item_id long, containment double"
    if not classes:
        return spark.createDataFrame([], schema)
    windows = docs.mapInArrow(_window_batches(classes, words),
                              "doc_id long, size_class long, place long, value long")
    candidates = stored(windows.join(sketches, ["size_class", "place", "value"])
                               .select("doc_id", "item_id").distinct(), "contained-candidates")
    texts = docs.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi")
    named = candidates.join(items.withColumnRenamed("text", "item_text"), "item_id")
    shares = texts.join(named, "doc_id").select("doc_id", "text", "item_id", "item_text").mapInArrow(
        _containment_batches, schema)
    return shares.where(F.col("containment") >= least).groupBy("doc_id", "item_id").agg(
        F.max("containment").alias("containment"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which benchmark items occur in which documents."""
    return contained_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
