"""Word and shingle hashing over batches of texts, and shared table helpers.

Words are maximal runs of bytes other than space and ``\\t \\n \\v \\f \\r``, with A-Z lower-cased.
Hashes are 64 bits wide.  All work is vectorised over slices of a few megabytes, so memory
stays bounded whatever the length of a table, a batch or a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from formsift.session import new_work_dir

SHINGLE_WORDS = 5
SLICE_BYTES = 2_000_000
LONG_WORD = 4096  # bytes; longer words are hashed one by one

_U = np.uint64
_ODD = _U(0x9E3779B97F4A7C15)
_MIX = _U(0xD6E8FEB86659FD93)
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# ASCII other than letters and digits: splits a text into bare terms.
NOT_ALNUM = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
# Keeps the first n bytes of a little-endian word of eight.
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder on shared storage and read it back: the lineage ends
    there, and the planner knows the table's size."""
    path = new_work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values; a bijection."""
    h = (h ^ (h >> _U(32))) * _MIX
    h = (h ^ (h >> _U(29))) * _ODD
    return h ^ (h >> _U(32))


def slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of rows that hold about ``SLICE_BYTES`` each, one row at least."""
    size = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    start, held = 0, 0
    for i, n in enumerate(size.tolist()):
        if held and held + n > SLICE_BYTES:
            yield start, i
            start, held = i, 0
        held += n
    if start < len(size):
        yield start, len(size)


def hash_words(texts: list[bytes], between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of words of each text.

    ``between`` marks the bytes that separate words; the space bytes must be among them.
    """
    data = np.frombuffer(b"\n".join(texts) + b"\n" + b" " * 8, dtype=np.uint8)
    space = between[data]
    edge = np.flatnonzero(space[1:] != space[:-1]) + 1
    if not space[0]:
        edge = np.concatenate([[0], edge])
    starts, ends = edge[0::2], edge[1::2]
    # Eight bytes from any offset, as one little-endian number.
    eight = np.lib.stride_tricks.as_strided(_LOWER[data], (len(data) - 7, 8), (1, 1))
    left = ends - starts
    h = mix(left.astype(np.uint64) + _ODD)
    # A word's length alone decides how it is hashed, so equal words agree in any company.
    long = np.flatnonzero(left > LONG_WORD)
    rows = np.flatnonzero(left <= LONG_WORD)
    at = starts[rows]
    while len(rows):
        part = eight[at].copy().view(np.uint64)[:, 0] & _KEEP[np.minimum(left[rows], 8)]
        h[rows] = mix(h[rows] ^ part)
        left[rows] -= 8
        more = left[rows] > 0
        rows, at = rows[more], at[more] + 8
    for r in long:
        rest = _LOWER[data[starts[r]:ends[r]]]
        rest = np.concatenate([rest, np.zeros(-len(rest) % 8, np.uint8)]).view(np.uint64)
        place = mix(np.arange(1, len(rest) + 1, dtype=np.uint64))
        h[r:r + 1] = mix(h[r:r + 1] ^ mix(rest ^ place).sum(dtype=np.uint64))
    length = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
    bounds = np.concatenate([[0], np.cumsum(length)])
    counts = np.diff(np.searchsorted(starts, bounds))
    return h, counts


def hash_shingles(texts: list[bytes], size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``size`` words of each text, in order and with repeats, and
    their number.  A text of fewer words has its whole sequence as its one shingle; a text
    without words has none."""
    words, counts = hash_words(texts)
    if not len(words):
        return words, counts
    total = len(words)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    run = np.zeros(total, np.uint64)
    for k in range(size):
        run = (run ^ padded[k:k + total]) * _MIX
        run ^= run >> _U(31)
    ends = np.cumsum(counts)
    begins = ends - counts
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        h = _U(counts[i])
        for w in words[begins[i]:ends[i]]:
            h = mix(np.array([h ^ w], np.uint64))[0]
        run[begins[i]] = h
    # Position of each shingle: the first ``made`` words of every text.
    out_ends = np.cumsum(made)
    index = np.arange(out_ends[-1]) + np.repeat(begins - (out_ends - made), made)
    return mix(run[index]), made


def word_numbers(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A number for every word in order, equal for equal words only (with case), and the
    number of words of each text."""
    split = [t.split() for t in texts]  # bytes are split at the same six characters
    counts = np.fromiter(map(len, split), np.int64, len(split))
    words = pa.array([w for s in split for w in s], pa.large_binary())
    return words.dictionary_encode().indices.to_numpy().astype(np.int64), counts


def text_bytes(texts: pa.Array, start: int, end: int) -> list[bytes]:
    """UTF-8 bytes of a range of rows; null counts as empty."""
    return [t or b"" for t in texts[start:end].cast(pa.binary()).to_pylist()]
