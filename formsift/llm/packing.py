"""Packing token sequences by cutting-stock column generation.

Documents longer than a sequence are cut into full pieces and one rest.  The rests are packed
by their length alone: a linear program over the histogram of lengths chooses how often each
pattern of lengths is used, a knapsack by dynamic programming finds the pattern that would
improve it most, and the rounded pattern counts are then handed out to the documents, which
are ranked within their length.  The program's size depends on the sequence length only, never
on the number of documents; what rounding leaves over is packed best-fit by length.

Defined results: null and empty texts have only the end id and are packed like any other
document; repeated rows are packed each on its own; documents with equal ids are numbered in
the order of their rows in the stored pieces.  Columns besides ``doc_id`` and ``text`` are
ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formsift.llm.texts import read_table, stored
from formsift.llm.tokens import encoder, tokenizer_path

SEQUENCE_TOKENS = 1024
GRAIN = 8               # lengths are rounded up to multiples of this in the program
END_ID = 0
LEAST_GAIN = 1e-3       # the program stops when a new pattern can't save this share
TOKENIZER = "byte_bpe_50k.json"


def best_pattern(values: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of lengths 1..capacity that fits, and its value."""
    best = np.zeros(capacity + 1)
    last = np.zeros(capacity + 1, dtype=np.int64)
    for room in range(1, capacity + 1):
        offers = best[room - 1::-1] + values[:room]  # a piece of 1, 2, ... room units
        k = int(np.argmax(offers))
        if offers[k] > best[room - 1]:
            best[room], last[room] = offers[k], k + 1
        else:
            best[room] = best[room - 1]
    pattern, room = np.zeros(capacity, dtype=np.int64), capacity
    while room > 0:
        if last[room]:
            pattern[last[room] - 1] += 1
            room -= last[room]
        else:
            room -= 1
    return float(best[capacity]), pattern


def solve_patterns(demand: np.ndarray, least_gain: float = LEAST_GAIN) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use them, covering ``demand[i]`` pieces of ``i + 1`` units.

    Column generation on the covering program, started from patterns of one length each;
    its counts are rounded down, and the remaining pieces are packed best-fit.
    """
    capacity = len(demand)
    kinds = np.flatnonzero(demand)
    if not len(kinds):
        return []
    need = demand[kinds].astype(float)
    columns = np.zeros((len(kinds), len(kinds)))
    np.fill_diagonal(columns, capacity // (kinds + 1))
    inverse = np.diag(1 / np.diag(columns))
    counts = inverse @ need
    while True:
        prices = inverse.sum(axis=0)  # every pattern costs one sequence
        values = np.zeros(capacity)
        values[kinds] = np.maximum(prices, 0)
        worth, pattern = best_pattern(values, capacity)
        if worth <= 1 + least_gain:
            break
        column = pattern[kinds].astype(float)
        direction = inverse @ column
        usable = direction > 1e-9
        ratio = np.full(len(kinds), np.inf)
        ratio[usable] = np.maximum(counts[usable], 0) / direction[usable]
        leave = int(np.argmin(ratio))
        if not np.isfinite(ratio[leave]):
            break
        columns[:, leave] = column
        pivot = inverse[leave] / direction[leave]
        inverse -= np.outer(direction, pivot)
        inverse[leave] = pivot
        counts = inverse @ need
    left, out = demand.copy(), []
    order = np.argsort(-counts)
    for j in order:
        pattern = np.zeros(capacity, dtype=np.int64)
        pattern[kinds] = np.rint(columns[:, j]).astype(np.int64)
        held = pattern > 0
        times = min(int(counts[j] + 1e-6), int((left[held] // pattern[held]).min()))
        if times > 0:
            out.append((pattern, times))
            left -= times * pattern
    return out + _best_fit(left)


def _best_fit(left: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Fill sequences one by one, always with the longest piece that still fits."""
    left, out, capacity = left.copy(), [], len(left)
    while left.any():
        pattern, room = np.zeros(capacity, dtype=np.int64), capacity
        while room > 0 and (fitting := np.flatnonzero(left[:room])).size:
            k = int(fitting[-1])
            take = min(int(left[k]), room // (k + 1))
            pattern[k] += take
            left[k] -= take
            room -= take * (k + 1)
        # The same pattern again, as often as its pieces last.
        held = pattern > 0
        again = int((left[held] // pattern[held]).min())
        left -= again * pattern
        out.append((pattern, again + 1))
    return out


def _piece_batches(path: str, size: int, end_id: int):
    """Token ids of each document in pieces of at most ``size``; a rest also gets its rank
    among the rests of equal rounded length in this partition."""
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches):
        from pyspark import TaskContext
        part, seen = TaskContext.get().partitionId(), {}
        piece_id = part << 33
        names = ["piece_id", "doc_id", "start", "length", "doc_tokens", "units", "part", "rank", "ids"]
        for batch in batches:
            column = batch.column("text")
            for a in range(0, batch.num_rows, 256):
                rows = {n: [] for n in names}
                found = encoder(path).encode(column[a:a + 256].to_pylist())
                for doc_id, ids in zip(batch.column("doc_id")[a:a + 256].to_pylist(), found):
                    ids += end
                    total = len(ids) // 4
                    for start in range(0, total, size):
                        length = min(size, total - start)
                        units = 0 if length == size else -(-length // GRAIN)
                        rank = seen.get(units, 0)
                        seen[units] = rank + 1
                        for name, value in zip(names, (piece_id, doc_id, start, length, total, units, part,
                                                       rank, ids[4 * start:4 * (start + length)])):
                            rows[name].append(value)
                        piece_id += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows[n], pa.binary() if n == "ids" else pa.int64()) for n in names], names)
    return run


def cut_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS,
                  end_id: int = END_ID) -> DataFrame:
    """Tokenize ``docs(doc_id, text)`` and cut each document, its end id included, into pieces
    of at most ``size`` tokens.  ``ids`` holds little-endian unsigned 32-bit token ids."""
    return stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _piece_batches(tokenizer, size, end_id),
        "piece_id long, doc_id long, start long, length long, doc_tokens long, units long, "
        "part long, rank long, ids binary"), "pieces")


def arrange_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Where each piece of ``cut_documents`` lies: ``piece_id, doc_id, start, length,
    ids_crc32, doc_tokens, sequence_id, offset``; ``with_ids`` adds the piece's token ids.

    The pieces of a sequence follow each other from offset 0 and hold ``size`` tokens at
    most; ``size`` is a multiple of ``GRAIN``.
    """
    spark = pieces.sparkSession
    # Ranks over all partitions: counts before a partition, for each length.
    before = Window.partitionBy("units").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = pieces.groupBy("units", "part").agg(F.count(F.lit(1)).alias("n"))
    shifts = stored(counts.select("units", "part", "n", F.coalesce(F.sum("n").over(before), F.lit(0))
                                  .alias("shift")), "piece-ranks")
    # At most size / GRAIN lengths reach the driver.
    totals = {r["units"]: r["n"] for r in shifts.groupBy("units").agg(F.sum("n").alias("n")).collect()}
    demand = np.array([totals.get(u, 0) for u in range(1, size // GRAIN + 1)], dtype=np.int64)
    rows, first = [], totals.get(0, 0)  # full pieces are sequences of their own
    handed = np.zeros(len(demand), dtype=np.int64)
    for pattern, times in solve_patterns(demand):
        slot = 0
        for k in np.flatnonzero(pattern).tolist():
            each = int(pattern[k])
            rows.append((k + 1, int(handed[k]), int(handed[k]) + each * times, each, first, slot))
            handed[k] += each * times
            slot += each
        first += times
    plan = spark.createDataFrame(
        rows, "units long, from_rank long, to_rank long, each long, first_sequence long, slot long")
    by_length = plan.groupBy("units").agg(F.sort_array(F.collect_list(
        F.struct("from_rank", "to_rank", "each", "first_sequence", "slot"))).alias("plan"))

    carried = ["ids"] if with_ids else []
    placed = (pieces.withColumn("ids_crc32", F.crc32("ids")).drop(*([] if with_ids else ["ids"]))
                    .join(shifts.select("units", "part", "shift"), ["units", "part"])
                    .withColumn("rank", F.col("rank") + F.col("shift"))
                    # The plan has one row per length, so its size is bounded by ``size``.
                    .join(F.broadcast(by_length), "units", "left"))
    use = F.filter("plan", lambda p: (p["from_rank"] <= F.col("rank"))
                   & (F.col("rank") < p["to_rank"]))[0]
    placed = placed.withColumn("use", use).withColumn("at", F.col("rank") - F.col("use.from_rank"))
    whole = F.col("units") == 0
    sequence = F.when(whole, F.col("rank")).otherwise(
        F.col("use.first_sequence") + F.floor(F.col("at") / F.col("use.each")))
    slot = F.when(whole, F.lit(0)).otherwise(F.col("use.slot") + F.col("at") % F.col("use.each"))
    placed = placed.select("piece_id", "doc_id", "start", "length", "ids_crc32", "doc_tokens",
                           sequence.cast("long").alias("sequence_id"), slot.alias("slot"), *carried)
    # A sequence has at most ``size`` pieces.
    inside = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(
        Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(inside), F.lit(0))).drop("slot")


def sequences(pieces: DataFrame, layout: DataFrame) -> DataFrame:
    """``(sequence_id, n_tokens, ids)``: the packed sequences themselves, not padded."""
    return joined_pieces(layout.select("piece_id", "sequence_id", "offset", "length").join(
        pieces.select("piece_id", "ids"), "piece_id"))


def joined_pieces(placed: DataFrame, *more: Column) -> DataFrame:
    """``(sequence_id, n_tokens, ids)`` from pieces that carry their ``ids``, with further
    aggregates ``more`` over the pieces of a sequence."""
    ordered = F.sort_array(F.collect_list(F.struct("offset", F.hex("ids").alias("ids"))))
    return placed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.unhex(F.concat_ws("", F.transform(ordered, lambda p: p["ids"]))).alias("ids"), *more)


def packed_sequences(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    pieces = cut_documents(read_table(spark, root, "documents"),
                           tokenizer or tokenizer_path(TOKENIZER))
    return arrange_pieces(pieces).drop("piece_id")
