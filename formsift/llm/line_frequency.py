"""Quality rules on words and lines, and removal of lines that a host repeats on its documents.

Lines are normalised (lower case, digits and punctuation left out, single spaces) and hashed
together with their host.  A line that stands in more than ``MAX_DOCS`` documents of one host is
removed from all of them except the first, the one with the smallest id, so that copied text
stays in the corpus once.  A document is rejected

* by the base rules: fewer than ``MIN_WORDS`` words, or more than half of its words within
  three-word windows that it holds twice or more;
* as depleted: less than half of its words are left without the removed lines.

One pass over the texts takes all measures and the hashes of the lines; the verdicts follow from
these alone, so texts are shuffled only where they are wanted back without their lines.  Each
line is counted once for a document.

Defined results: null, empty and blank texts have no words and fail the base rules; lines
without letters are never removed; rows that agree in id and text count as one document and are
treated alike; documents without a host form one host; without ids every document loses the
line.  Further columns pass through, except those named like a result, which it replaces.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formsift.llm.texts import read_table, slices, stored, text_bytes, word_numbers

MAX_DOCS = 10           # documents of one host that may hold a line
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_LEFT_PERCENT = 50   # words that must remain once the frequent lines are gone

SYMBOLS = "#*$%&|<>"
_SPACE = " \t\n\x0b\f\r"
_WINDOW = 3
_DROPPED = bytes(ord(c) for c in string.punctuation + string.digits)
_MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_RESULTS = [*_MEASURES, "n_words_left", "lines_removed", "base_failed", "kept"]
_LINES = pa.list_(pa.struct([("line", pa.int64()), ("words", pa.int64()), ("times", pa.int64())]))
_LINES_SQL = "array<struct<line: bigint, words: bigint, times: bigint>>"


def line_hashes(text: str, host: int) -> list[int]:
    """A signed 64-bit hash for every line; 0 for lines without letters."""
    seed = host & (2**64 - 1)
    out = []
    for line in text.lower().encode().translate(None, _DROPPED).split(b"\n"):
        words = line.split()
        h = xxhash.xxh3_64_intdigest(b" ".join(words), seed) if words else 0
        out.append(h - 2**64 if h >= 2**63 else h)
    return out


def repeated_words(texts: list[bytes]) -> np.ndarray:
    """How many words of each text lie in three-word windows that it holds twice or more."""
    words, counts = word_numbers(texts)
    text = np.repeat(np.arange(len(counts)), counts)
    n = len(words) - _WINDOW + 1
    if n < 1:
        return np.zeros(len(counts), np.int64)
    begin = np.flatnonzero(text[:n] == text[_WINDOW - 1:])
    code, base = text[begin], int(words.max()) + 1
    for k in range(_WINDOW):  # numbered anew at each step, so that codes stay exact
        code = np.unique(code * base + words[begin + k], return_inverse=True)[1]
    again = begin[np.bincount(code, minlength=1)[code] > 1]
    inside = np.zeros(len(words), bool)
    for k in range(_WINDOW):
        inside[again + k] = True
    return np.bincount(text[inside], minlength=len(counts))


def _measure_batches(batches):
    for batch in batches:
        texts = batch.column("text")
        for start, end in slices(texts):
            hosts = batch.column("host")[start:end].to_pylist()
            repeats = repeated_words(text_bytes(texts, start, end)).tolist()
            rows, held = [], []
            for text, host, n_repeat in zip(texts[start:end].to_pylist(), hosts, repeats):
                text = text or ""
                lines = text.split("\n")
                sizes = [len(x.encode().split()) for x in lines]
                worded = [x for x, n in zip(lines, sizes) if n]
                rows.append((sum(sizes), len(text) - sum(map(text.count, _SPACE)), sum(map(text.count, SYMBOLS)),
                             len(worded) - len(set(worded)), n_repeat))
                found: dict[int, list[int]] = {}
                for h, n in zip(line_hashes(text, host), sizes):
                    if h:
                        entry = found.setdefault(h, [0, 0])
                        entry[0] += n
                        entry[1] += 1
                held.append([{"line": h, "words": n, "times": k} for h, (n, k) in found.items()])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_key")[start:end], batch.column("doc_id")[start:end],
                 *[pa.array(c, pa.int64()) for c in zip(*rows)], pa.array(held, _LINES)],
                ["doc_key", "doc_id", *_MEASURES, "lines"])


def _remove_batches(batches):
    """The texts without the lines that they have to give up."""
    for batch in batches:
        left = []
        for text, host, removed in zip(*(batch.column(c).to_pylist() for c in ("text", "host", "removed"))):
            if removed:
                gone = set(removed)
                text = "\n".join(x for x, h in zip(text.split("\n"), line_hashes(text, host)) if h not in gone)
            left.append(text)
        yield pa.RecordBatch.from_arrays([*batch.columns[3:], pa.array(left, pa.string())],
                                         [*batch.schema.names[3:], "text"])


def _keyed(docs: DataFrame, host: Column | None, *further: Column) -> DataFrame:
    host = F.col("source") if host is None else host
    return docs.select(F.col("text"), F.xxhash64(host).alias("host"), *further,
                       F.xxhash64("doc_id", "text").alias("doc_key"), F.col("doc_id").cast("long").alias("doc_id"))


def line_verdicts(docs: DataFrame, host: Column | None = None, max_docs: int = MAX_DOCS) -> DataFrame:
    """Per row of ``docs(doc_id, text, ...)`` the measures of its whole text and the verdicts
    ``base_failed`` and ``kept``; ``removed`` holds the hashes of the lines that it has to give
    up because its host (by default the column ``source``) repeats them."""
    measured = stored(_keyed(docs, host).mapInArrow(
        _measure_batches, f"doc_key long, doc_id long, {''.join(f'{c} long, ' for c in _MEASURES)}lines {_LINES_SQL}"),
        "line-measures")
    # Rows that agree in id and text are one document.
    lines = measured.select("doc_key", "doc_id", "lines").dropDuplicates(["doc_key"]).select(
        "doc_key", "doc_id", F.inline("lines"))
    frequent = stored(lines.groupBy("line").agg(F.count(F.lit(1)).alias("docs"), F.min("doc_id").alias("first"))
                           .where(F.col("docs") > max_docs).drop("docs"), "frequent-lines")
    lost = (lines.join(frequent, "line").where(F.col("first").isNull() | ~F.col("doc_id").eqNullSafe(F.col("first")))
                 .groupBy("doc_key").agg(F.sum("words").alias("lost"), F.sum("times").alias("lines_removed"),
                                         F.collect_list("line").alias("removed")))
    base = ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    left = F.col("n_words") - F.coalesce("lost", F.lit(0))
    depleted = 100 * left < MIN_LEFT_PERCENT * F.col("n_words")
    return measured.join(lost, "doc_key", "left").select(
        "doc_key", "doc_id", *_MEASURES, left.alias("n_words_left"),
        F.coalesce("lines_removed", F.lit(0)).alias("lines_removed"),
        base.alias("base_failed"), (~base & ~depleted).alias("kept"), "removed")


def apply_line_rules(docs: DataFrame, host: Column | None = None, max_docs: int = MAX_DOCS) -> DataFrame:
    """``docs`` without the lines that their hosts repeat, with the columns of
    ``line_verdicts`` except the keys."""
    rest = [c for c in docs.columns if c.lower() not in {*_RESULTS, "text"}]
    columns = [f"_{i}" for i in range(len(rest))]
    verdicts = line_verdicts(docs, host, max_docs).drop("doc_id").dropDuplicates(["doc_key"])
    keyed = _keyed(docs, host, *[F.col(f"`{c}`").alias(n) for c, n in zip(rest, columns)]).drop("doc_id")
    # Texts are dealt by key at every size, since the verdicts are as many.
    joined = keyed.join(verdicts.hint("merge"), "doc_key").select("text", "host", "removed", *columns, *_RESULTS)
    types = [*[docs.schema[c].dataType.simpleString() for c in rest],
             *[verdicts.schema[c].dataType.simpleString() for c in _RESULTS], "string"]
    out = joined.mapInArrow(_remove_batches, ", ".join(
        f"{c} {t}" for c, t in zip([*columns, *_RESULTS, "text"], types)))
    named = {c: F.col(n).alias(c) for c, n in zip(rest, columns)} | {"text": F.col("text")}
    return out.select(*[named[c] for c in docs.columns if c in named], *_RESULTS)


def documents_by_line_rules(spark: SparkSession, root: str) -> DataFrame:
    """Which documents pass the quality rules once frequent lines of their source are gone."""
    verdicts = line_verdicts(read_table(spark, root, "documents").select("doc_id", "source", "text"))
    return verdicts.select("doc_id", *_MEASURES, "base_failed", "kept", "n_words_left", "lines_removed")
