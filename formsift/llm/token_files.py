"""Token ids in binary files of patched frame-of-reference blocks.

A file is a run of records.  Each record holds consecutive documents, in ascending order of
their ids, and is laid out as follows (little-endian):

* ``TOKS``, format version, number of documents, ids and blocks; partition and record number;
* for each document its id and its number of tokens (a flag marks a missing id);
* the start of each block in bytes, so that a reader can go straight to any id;
* the blocks of up to 128 ids.  A block stores its smallest id, a width in bits, and the ids
  less that minimum packed at this width.  The width fits most of the block (a percentile of
  its ids); the high bits of the others stand in an exception list with their positions;
* a line feed, which ends the record.

Spark writes the files, so they may lie on any storage it reaches, and a lost task leaves
nothing behind.  Null and empty texts have the end id only; documents with equal ids keep the
order of their texts.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formsift.llm.texts import read_table, stored
from formsift.llm.tokens import encoder, tokenizer_path
from formsift.session import new_work_dir

BLOCK_IDS = 128
FIT_PERCENT = 90        # share of a block's ids that its width must hold
RECORD_IDS = 250_000    # a record is closed at the document that reaches this
FILE_RECORDS = 16       # and a file at this many records
END_ID = 2
TOKENIZER = "word_bpe_49k.json"

_HEAD = struct.Struct("<4sIIQIII")
_BLOCK = struct.Struct("<IHBB")  # smallest id, ids, width, exceptions


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of equal length as rows of bytes, ``width`` bits for each value."""
    eights = values.reshape(len(values), -1, 8).astype(np.uint64)  # eight values fill whole bytes
    out = np.zeros((*eights.shape[:2], width), np.uint8)
    for i in range(8 if width else 0):
        byte, shift = divmod(i * width, 8)
        moved = eights[:, :, i] & np.uint64((1 << width) - 1)
        moved <<= np.uint64(shift)
        for k in range((shift + width + 7) // 8):
            out[:, :, byte + k] |= (moved >> np.uint64(8 * k)).astype(np.uint8)
    return out.reshape(len(values), -1)


def _unpack(rows: np.ndarray, width: int) -> np.ndarray:
    """The values of rows that ``_pack`` made."""
    byte, shift = np.divmod(np.arange(BLOCK_IDS) * width, 8)
    rows = np.pad(rows, ((0, 0), (0, 4)))
    kind = np.uint32 if width <= 25 else np.uint64  # a value and up to seven bits before it
    out = np.zeros((len(rows), BLOCK_IDS), kind)
    for k in range((width + 14) // 8):
        out |= rows[:, byte + k].astype(kind) << kind(8 * k)
    return ((out >> shift.astype(kind)) & kind((1 << width) - 1)).astype(np.uint32)


def encode_blocks(ids: np.ndarray) -> tuple[bytes, np.ndarray]:
    """All blocks of ``ids`` (unsigned 32-bit), and where each starts."""
    count = -(-len(ids) // BLOCK_IDS)
    sizes = np.full(count, BLOCK_IDS)
    if count:
        sizes[-1] = len(ids) - BLOCK_IDS * (count - 1)
    padded = np.concatenate([ids, np.full(count * BLOCK_IDS - len(ids), ids[-1] if count else 0,
                                          np.uint32)]).reshape(count, BLOCK_IDS)
    least = padded.min(axis=1, initial=np.iinfo(np.uint32).max)
    rest = padded - least[:, None]
    fit = np.partition(rest, BLOCK_IDS * FIT_PERCENT // 100, axis=1)[:, BLOCK_IDS * FIT_PERCENT // 100]
    widths = np.ceil(np.log2(fit.astype(np.float64) + 1)).astype(np.int64)
    over = rest >> np.minimum(widths, 31)[:, None].astype(np.uint32)
    over[widths == 32] = 0
    packed: list[bytes] = [b""] * count
    for width in np.unique(widths).tolist():
        rows = np.flatnonzero(widths == width)
        for i, row in zip(rows.tolist(), _pack(rest[rows], width)):
            packed[i] = row.tobytes()
    row, place = np.nonzero(over)
    cuts = np.searchsorted(row, np.arange(count + 1))
    high = over[row, place].astype("<u4")
    parts, starts, at = [], np.zeros(count, "<u4"), 0
    for i in range(count):
        a, b = int(cuts[i]), int(cuts[i + 1])
        block = (_BLOCK.pack(int(least[i]), int(sizes[i]), int(widths[i]), b - a) + packed[i]
                 + place[a:b].astype(np.uint8).tobytes() + high[a:b].tobytes())
        starts[i] = at
        at += len(block)
        parts.append(block)
    return b"".join(parts), starts


def decode_blocks(data: bytes, starts: np.ndarray) -> np.ndarray:
    """The ids of the blocks that begin at ``starts``."""
    out = np.zeros((len(starts), BLOCK_IDS), np.uint32)
    sizes = np.zeros(len(starts), np.int64)
    heads = [_BLOCK.unpack_from(data, s) for s in starts.tolist()]
    widths = np.array([h[2] for h in heads], dtype=np.int64)
    raw = np.frombuffer(data, np.uint8)
    for width in np.unique(widths).tolist():
        rows, length = np.flatnonzero(widths == width), BLOCK_IDS * width // 8
        if width:
            at = starts[rows].astype(np.int64)[:, None] + _BLOCK.size + np.arange(length)
            out[rows] = _unpack(raw[at], width)
    for i, (start, (least, size, width, extra)) in enumerate(zip(starts.tolist(), heads)):
        if extra:
            at = start + _BLOCK.size + BLOCK_IDS * width // 8
            place = np.frombuffer(data, np.uint8, extra, at)
            out[i, place] |= np.frombuffer(data, "<u4", extra, at + extra) << np.uint32(width)
        out[i] += np.uint32(least)
        sizes[i] = size
    return out[np.arange(BLOCK_IDS) < sizes[:, None]]


def encode_record(doc_ids: list[int | None], documents: list[bytes], part: int, number: int) -> bytes:
    """One record of documents given as little-endian unsigned 32-bit ids."""
    ids = np.frombuffer(b"".join(documents), "<u4")
    blocks, starts = encode_blocks(ids)
    index = np.zeros(len(documents), "<i8,<i8,u1")
    index["f0"] = [d or 0 for d in doc_ids]
    index["f1"] = [len(d) // 4 for d in documents]
    index["f2"] = [d is None for d in doc_ids]
    head = _HEAD.pack(b"TOKS", 1, len(documents), len(ids), len(starts), part, number)
    return head + index.tobytes() + starts.tobytes() + struct.pack("<Q", len(blocks)) + blocks


def decode_records(data: bytes):
    """``(part, number, doc_ids, lengths, ids)`` of each record of a file."""
    at = 0
    while at < len(data):
        magic, version, docs, _, blocks, part, number = _HEAD.unpack_from(data, at)
        if magic != b"TOKS" or version != 1:
            raise ValueError(f"no token record at byte {at}")
        at += _HEAD.size
        index = np.frombuffer(data, "<i8,<i8,u1", docs, at)
        at += index.nbytes
        starts = np.frombuffer(data, "<u4", blocks, at)
        at += starts.nbytes
        size, = struct.unpack_from("<Q", data, at)
        at += 8
        doc_ids = [None if missing else int(d) for d, _, missing in index]
        yield part, number, doc_ids, index["f1"].astype(np.int64), decode_blocks(data[at:at + size], starts)
        at += size + 1  # and the line feed


def _record_batches(path: str, end_id: int):
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches):
        from pyspark import TaskContext
        part, number = TaskContext.get().partitionId(), 0
        doc_ids, documents, held = [], [], 0
        for batch in batches:
            for a in range(0, batch.num_rows, 256):
                found = encoder(path).encode(batch.column("text")[a:a + 256].to_pylist())
                for doc_id, ids in zip(batch.column("doc_id")[a:a + 256].to_pylist(), found):
                    doc_ids.append(doc_id)
                    documents.append(ids + end)
                    held += len(ids) // 4 + 1
                    if held >= RECORD_IDS:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([encode_record(doc_ids, documents, part, number)])], ["record"])
                        doc_ids, documents, held, number = [], [], 0, number + 1
        if documents:
            yield pa.RecordBatch.from_arrays(
                [pa.array([encode_record(doc_ids, documents, part, number)])], ["record"])
    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode ``docs(doc_id, text)`` and write the files; their names sort by document id."""
    order = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text"), F.col("text")]
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange(
        F.col("doc_id").asc_nulls_last()).sortWithinPartitions(*order)
    records = ordered.mapInArrow(_record_batches(tokenizer, end_id), "record binary")
    # The text writer puts out the bytes of a value as they are, and a line feed.
    (records.select(F.col("record").cast("string").alias("value")).write
            .option("maxRecordsPerFile", FILE_RECORDS).text(folder))


def _document_batches(batches):
    names = ["part", "number", "place", "doc_id", "local_start", "n_tokens", "ids"]
    for batch in batches:
        for content in batch.column("content"):
            for part, number, doc_ids, lengths, ids in decode_records(content.as_py()):
                ends = np.cumsum(lengths)
                raw = ids.astype("<u4").tobytes()
                yield pa.RecordBatch.from_arrays([
                    pa.array([part] * len(doc_ids), pa.int64()), pa.array([number] * len(doc_ids), pa.int64()),
                    pa.array(range(len(doc_ids)), pa.int64()), pa.array(doc_ids, pa.int64()),
                    pa.array(ends - lengths), pa.array(lengths),
                    pa.array([raw[4 * (e - n):4 * e] for e, n in zip(ends.tolist(), lengths.tolist())],
                             pa.binary())], names)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of the files: ``part, number, place`` (their order), ``doc_id``,
    ``local_start`` (ids before them in their record), ``n_tokens`` and ``ids``."""
    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInArrow(_document_batches, "part long, number long, place long, doc_id long, "
                            "local_start long, n_tokens long, ids binary")


def token_file_index(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents to token files, read them back, and say where each one lies."""
    folder = new_work_dir(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), folder,
                      tokenizer or tokenizer_path(TOKENIZER))
    found = stored(read_token_files(spark, folder).select(
        "part", "number", "doc_id", "local_start", "n_tokens", F.crc32("ids").alias("ids_crc32")),
        "token-index")
    # Records of a partition follow each other, partitions follow each other: sum up what lies
    # before, first over the records of each partition, then over the partitions.
    records = found.groupBy("part", "number").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.partitionBy("part").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    records = records.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    parts = records.groupBy("part").agg(F.sum("n").alias("n"))
    # One row for each partition.
    all_earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(all_earlier), F.lit(0)).alias("base"))
    return (found.join(records.select("part", "number", "before"), ["part", "number"])
                 .join(parts, "part")
                 .select("doc_id", (F.col("base") + F.col("before") + F.col("local_start")).alias("start"),
                         "n_tokens", "ids_crc32"))
