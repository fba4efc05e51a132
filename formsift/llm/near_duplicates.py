"""Near-duplicate documents by fast similarity sketching, banding and exact verification.

A document is the set of its distinct five-word shingles.  Its sketch has one coordinate per
bin: in each of the first rounds every shingle is thrown into a random bin and the smallest
value of a round wins; values of later rounds are larger, so they fill only bins that are
still empty, and the last rounds fill one bin each, so that no coordinate stays empty.  Two
sketches agree in a coordinate with a probability equal to the Jaccard similarity, and the
agreement is concentrated as if coordinates were independent.

Equal sets are merged before the search, so a text copied a million times is one member.
Members of a band bucket are compared with the bucket's first member, and those that stay apart
with the best-linked document of the bucket's largest component: both are linear in its size.
What is then still outside the largest component is held against all members of other
components inside the tasks: members of a bucket are dealt to blocks of bounded size, two blocks
meet in a task, pairs whose sketches agree enough for a link are compared on their full sets, and
only links that join two components leave the task.  All links are confirmed on full sets.

Defined results: null, empty or blank texts have size 0 and link with nothing; rows that
share a ``doc_id`` count as one document when links are followed; a null ``doc_id`` never
names a component; further columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formsift.llm.texts import (SHINGLE_WORDS, hash_shingles, mix, read_table, slices, stored,
                                text_bytes)
from formsift.operators.components import connected_components

BANDS = 32
ROWS = 5
SIMILARITY_PERCENT = 75
BLOCK_MEMBERS = 1_000   # of a bucket that meet in one task, on either side,
BLOCK_SHINGLES = 2_000_000  # and how many shingles they have
SKETCH_SLACK = 3.5      # standard errors by which sketches may agree less than a link's texts

_U = np.uint64
_ROUND_BITS = 8  # the top bits of a value hold its round


def sketch(shingles: np.ndarray, bins: int) -> np.ndarray:
    """One value per bin from distinct shingle hashes (at least one)."""
    out = np.full(bins, np.iinfo(np.uint64).max, np.uint64)
    for r in range(bins):
        h = mix(shingles + _U((r + 1) * 0x2545F4914F6CDD1D & (2**64 - 1)))
        value = (h >> _U(_ROUND_BITS)) | _U(min(r, 255) << (64 - _ROUND_BITS))
        np.minimum.at(out, (mix(h) % _U(bins)).astype(np.int64), value)
        if out.max() != np.iinfo(np.uint64).max:
            return out
    # What is still empty gets a round of its own, in which every shingle takes part.
    for b in np.flatnonzero(out == np.iinfo(np.uint64).max):
        out[b] = mix(shingles ^ mix(np.array([b + 1], np.uint64))).min() >> _U(1) | _U(1 << 63)
    return out


def _sketch_batches(bands: int, rows: int):
    def run(batches):
        salt = mix(np.arange(1, bands + 1, dtype=np.uint64))
        for batch in batches:
            texts = batch.column("text")
            for start, end in slices(texts):
                flat, made = hash_shingles(text_bytes(texts, start, end))
                sizes, prints, keys, coarse, at = [], [], [], [], 0
                for n in made.tolist():
                    own = np.unique(flat[at:at + n])
                    at += n
                    sizes.append(len(own))
                    if not n:
                        prints.append(None)
                        keys.append(None)
                        coarse.append(None)
                        continue
                    mixed = mix(own)
                    prints.append(mixed.sum(dtype=np.uint64).tobytes()
                                  + np.bitwise_xor.reduce(mix(mixed)).tobytes()
                                  + len(own).to_bytes(8, "little"))
                    s, h = sketch(own, bands * rows).reshape(bands, rows), salt.copy()
                    for k in range(rows):
                        h = mix(h ^ s[:, k])
                    keys.append(h.view(np.int64))
                    coarse.append(s.ravel().astype(np.uint16).view(np.int16))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[start:end], pa.array(sizes, pa.int64()),
                     pa.array(prints, pa.binary()), pa.array(keys, pa.list_(pa.int64())),
                     pa.array(coarse, pa.list_(pa.int16()))],
                    ["doc_id", "n_shingles", "set_print", "bands", "sketch"])
    return run


def _verify_batches(percent: int):
    """Keep the pairs whose texts share enough shingles."""
    def run(batches):
        for batch in batches:
            left, right = batch.column("left_text"), batch.column("right_text")
            keep, last, last_set = [], None, None
            for start, end in slices(left):
                lefts, rights = text_bytes(left, start, end), text_bytes(right, start, end)
                flat, made = hash_shingles(lefts)
                at = 0
                for text, n in zip(rights, made.tolist()):
                    own = np.unique(flat[at:at + n])
                    at += n
                    if text != last:  # rows of one partner come together
                        last, last_set = text, np.unique(hash_shingles([text])[0])
                    both = len(np.intersect1d(own, last_set, assume_unique=True))
                    keep.append(both > 0
                                and 100 * both >= percent * (len(own) + len(last_set) - both))
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _linked(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` that are similar enough, compared on their whole texts."""
    pairs = stored(pairs.where(F.col("a") != F.col("b")).distinct(), "candidate-pairs")
    ids = pairs.select(F.col("a").alias("doc_id")).unionByName(
        pairs.select(F.col("b").alias("doc_id"))).distinct()
    # The same kind of join at every size: ids of candidates grow with the corpus.
    texts = docs.join(ids.hint("merge"), "doc_id", "left_semi")
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("left_text"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("right_text"))
    both = pairs.join(left.hint("merge"), "a").join(right.hint("merge"), "b")
    return stored(both.mapInArrow(_verify_batches(percent), "a long, b long"), "links")


def _apart(crowded: DataFrame, groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Members of buckets with several components: those outside the largest one, whose name
    is ``top``, and all of them."""
    placed = (crowded.where("size > 2").join(groups, F.col("id") == F.col("node"), "left")
                     .select("bucket", "id", F.coalesce("component", "id").alias("part")))
    parts = placed.groupBy("bucket", "part").agg(F.count(F.lit(1)).alias("n"))
    largest = parts.groupBy("bucket").agg(F.max_by("part", F.struct("n", "part")).alias("top"),
                                          F.count(F.lit(1)).alias("parts")).where("parts > 1")
    members = stored(placed.join(largest, "bucket").select("bucket", "id", "part", "top"), "open-buckets")
    return members.where("part != top"), members


def _block_links(bins: int, percent: int):
    """The links between two blocks of a bucket that join different components."""
    share = percent / 100
    enough = bins * share - SKETCH_SLACK * (bins * share * (1 - share)) ** 0.5

    def run(table: pa.Table) -> pa.Table:
        side = table.column("outside").to_numpy(zero_copy_only=False)
        ids, part = table.column("id").to_pylist(), table.column("part").to_pylist()
        sketches = np.stack(table.column("sketch").to_numpy())
        keys = np.stack(table.column("bands").to_numpy())
        texts = table.column("text").combine_chunks()
        sets: list[np.ndarray] = []
        for start, end in slices(texts):
            flat, made = hash_shingles(text_bytes(texts, start, end))
            sets += [np.unique(s) for s in np.split(flat, np.cumsum(made)[:-1])]
        root: dict[int, int] = {}

        def top(x: int) -> int:
            while root.get(x, x) != x:
                root[x] = x = root.get(root[x], root[x])
            return x

        bucket, found = table.column("bucket")[0].as_py(), []
        others = np.flatnonzero(~side)
        for i in np.flatnonzero(side).tolist():
            near = others[(sketches[others] == sketches[i]).sum(axis=1) >= enough]
            # Two members meet in several buckets; the first one that they share compares them.
            shared = np.where(keys[near] == keys[i], keys[near], np.iinfo(np.int64).max)
            for j in near[shared.min(axis=1, initial=np.iinfo(np.int64).max) == bucket].tolist():
                one, other = top(part[i]), top(part[j])
                if one == other:
                    continue
                both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                    root[one] = other
                    found.append((ids[i], ids[j]))
        return pa.table({"a": pa.array([f[0] for f in found], pa.int64()),
                         "b": pa.array([f[1] for f in found], pa.int64())})
    return run


def _compare_blocks(members: DataFrame, sets: DataFrame, docs: DataFrame,
                    bins: int, percent: int) -> DataFrame:
    """Links between components of open buckets: members outside the largest one against all."""
    sized = members.join(sets.select(F.col("first_id").alias("id"), "sketch", "bands", "n_shingles"), "id")
    outside = F.col("part") != F.col("top")

    def blocks(of: Column) -> Column:
        return F.greatest(F.ceil(F.count(F.when(of, 1)) / BLOCK_MEMBERS),
                          F.ceil(F.sum(F.when(of, F.col("n_shingles"))) / BLOCK_SHINGLES)).cast("int")

    counts = sized.groupBy("bucket").agg(blocks(outside).alias("n_outside"), blocks(F.lit(True)).alias("n_all"))
    ids = members.select(F.col("id").alias("doc_id")).distinct()
    texts = docs.join(ids.hint("merge"), "doc_id", "left_semi").select(F.col("doc_id").alias("id"), "text")
    whole = sized.join(counts, "bucket").join(texts.hint("merge"), "id")
    own = F.xxhash64("id")

    def dealt(rows: DataFrame, side: bool, mine: str, theirs: str, block: str, partner: str) -> DataFrame:
        """Each member in its block, once for each block of the other side."""
        return rows.select("bucket", "id", "part", "sketch", "bands", "text", F.lit(side).alias("outside"),
                           F.pmod(own, F.col(mine)).cast("int").alias(block),
                           F.explode(F.sequence(F.lit(0), F.col(theirs) - 1)).alias(partner))

    met = dealt(whole.where(outside), True, "n_outside", "n_all", "i", "j").unionByName(
        dealt(whole, False, "n_all", "n_outside", "j", "i"))
    return met.groupBy("bucket", "i", "j").applyInArrow(_block_links(bins, percent), "a long, b long")


def duplicate_groups(docs: DataFrame, bands: int = BANDS, rows: int = ROWS,
                     percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs(doc_id, text)``.

    Documents are linked when 100 * shared shingles >= ``percent`` * all shingles of the
    two; ``component_id`` is the smallest id reachable over links, and ``kept`` marks the
    document that stands for its component.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = stored(docs.mapInArrow(
        _sketch_batches(bands, rows),
        "doc_id long, n_shingles long, set_print binary, bands array<long>, sketch array<short>"), "sketches")
    sets = stored(sketches.where("set_print is not null").groupBy("set_print").agg(
        F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch"),
        F.first("n_shingles").alias("n_shingles")), "distinct-sets")
    members = sets.where("first_id is not null").select(
        F.col("first_id").alias("id"), F.explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(F.min("id").alias("first"), F.max("id").alias("last"),
                                            F.count(F.lit(1)).alias("size")).where("first < last")
    crowded = stored(members.join(buckets, "bucket"), "bucket-members")
    links = _linked(crowded.select(F.col("id").alias("a"), F.col("first").alias("b")), docs, percent)
    # Rows that share an id are one document: they tie the sets that they hold.
    ties = (sketches.where("set_print is not null and doc_id is not null")
                    .join(sets.select("set_print", "first_id"), "set_print")
                    .where("doc_id != first_id")
                    .join(sets.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id", "left_semi")
                    .select(F.col("doc_id").alias("a"), F.col("first_id").alias("b")))
    links = links.unionByName(ties)
    groups = stored(connected_components(links, "a", "b"), "components")

    # Members that stay apart meet the best-linked document of the bucket's largest component.
    ends = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").count()
    hubs = ends.join(groups, "node").groupBy("component").agg(
        F.max_by("node", F.struct("count", "node")).alias("hub"))
    outside, _ = _apart(crowded, groups)
    pairs = outside.join(hubs, F.col("top") == F.col("component"), "left").select(
        F.col("id").alias("a"), F.coalesce("hub", "top").alias("b"))
    more = _linked(pairs, docs, percent)
    links = stored(links.unionByName(more), "links")
    groups = stored(connected_components(links, "a", "b"), "components")

    # What is left is held against all other components of its buckets, block by block.
    _, rest = _apart(crowded, groups)
    more = stored(_compare_blocks(rest, sets, docs, bands * rows, percent), "links")
    if not more.isEmpty():
        groups = stored(connected_components(links.unionByName(more), "a", "b"), "components")

    named = sets.join(groups, F.col("first_id") == F.col("node"), "left").select(
        "set_print", F.coalesce("component", "first_id").alias("component_id"))
    out = sketches.join(named, "set_print", "left")
    component = F.coalesce("component_id", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are near copies of each other, and which one stands for its group."""
    return duplicate_groups(read_table(spark, root, "documents"))
