"""Which tokens of two tokenizers cover the same bytes, and how often over a corpus.

Both tokenizers encode a space and the text.  Byte offsets where tokens of both end cut the two
sequences into groups, and every token of one side is linked with every token of the other side
in its group.  A pair of ids counts once for each document that holds it linked.

The count goes over the corpus twice.  The first pass collects the linked pairs, each task its
own with the number of its documents.  A minimal perfect hash of the distinct pairs then gives
every pair a place in dense vectors, which the tasks fill and a tree of tasks adds up.  The
second pass aligns the documents again and looks their pairs up.  Hash and vectors take 16
bytes a pair; they are made for ``SLICE_PAIRS`` pairs at a time, so that their size is bounded
whatever the corpus, and the second pass is repeated for each further slice.

Tokens never reach over a space behind a letter or a sign, so texts are cut there, and a worker
aligns each piece that it meets only once.  A piece stands for itself and the space before it.

Defined results: null and empty texts, and texts whose tokens don't spell them, have no
tokens: zeros and no groups.  Repeated rows count as documents of their own.  Further columns
pass through, except those named like a result, which it replaces.
"""

from __future__ import annotations

import os
import re
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsift.llm.byte_vocabulary import LONGEST_WORD, ByteEncoder, byte_tokens, piece_tokens
from formsift.llm.pair_index import PairIndex
from formsift.llm.texts import read_table, slices, stored
from formsift.llm.tokens import tokenizer_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
SLICE_PAIRS = 8_000_000   # pairs whose counts are held at once
HELD_PIECES = 300_000     # pieces that a worker remembers
HELD_PAIRS = 2_000_000    # pairs that a task collects before it passes them on

_CUT = re.compile(r"(?<=[!-~\w]) ")
_ODD_SPACE = re.compile(r"(?<![!-~\w]) ")  # a space where texts can't be cut
_START = "x"   # a token of its own in front of pieces that are encoded alone
_TOGETHER = 20  # pieces that the piece tokenizer takes at once; more make it slower
_RESULTS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
_aligners: dict[tuple[str, str, bool], Aligner] = {}


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size."""
    ends = np.cumsum(sizes)
    return np.arange(int(sizes.sum())) + np.repeat(starts - (ends - sizes), sizes)


class Aligner:
    """Aligns pieces of texts and remembers them by number."""

    def __init__(self, byte_path: str, piece_path: str, write: bool):
        """``write``: whether groups are wanted as text."""
        self.write = write
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.bytes = ByteEncoder(byte_path)
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        self.a_tokens, self.b_tokens = byte_tokens(byte_path), piece_tokens(self.pieces)
        self.a_length, self.b_length = (np.array([len(t) for t in side], np.int64)
                                        for side in (self.a_tokens, self.b_tokens))
        if any(_CUT.search(t.decode(errors="replace")) for side in (self.a_tokens, self.b_tokens) for t in side):
            raise ValueError("texts can't be cut at spaces: a token reaches over one")
        # How a token is written, by whether another one of its side follows in the group.
        self.written = [f"{i}{end}" for side, last in ((self.a_tokens, "|"), (self.b_tokens, ";"))
                        for end in (",", last) for i in range(len(side))]
        self.clear()

    def clear(self) -> None:
        self.held: dict[str, int] = {}
        self.numbers = np.empty((0, 5), np.int64)  # a tokens, b tokens, groups, links, 1 if spelt
        self.texts: list[str] = []
        self.pairs, self.times = np.empty(0, np.int64), np.empty(0, np.int64)
        self.bounds = np.zeros(1, np.int64)        # where the pairs of each piece end

    def _spell(self, a: list[int], b: list[int], text: str) -> tuple[np.ndarray, np.ndarray, bool]:
        raw = text.encode()
        spelt = (b"".join(map(self.a_tokens.__getitem__, a)) == raw
                 and b"".join(map(self.b_tokens.__getitem__, b)) == raw)
        return np.array(a, np.int64), np.array(b, np.int64), spelt

    def learn(self, pieces: list[str]) -> None:
        """Align new pieces: common ones together, long or unusual ones alone."""
        common, other = [], []
        for p in pieces:
            (common if 0 < len(p) <= LONGEST_WORD and not p[-1].isspace() else other).append(p)
        # Characters that the quicker encoder may sort differently stay among themselves.
        self._learn_together([p for p in common if p.isascii()])
        self._learn_together([p for p in common if not p.isascii()])
        for p in other:
            a = self.bytes.encode_slowly(f"{_START} {p}")
            b = self.pieces.encode(f"{_START} {p}")
            if self.a_tokens[a[0]] != _START.encode() or self.b_tokens[b[0]] != b" " + _START.encode():
                raise ValueError(f"{_START!r} is no token of its own")
            self._add([p], *self._spell(a[1:], b[1:], " " + p))

    def _learn_together(self, pieces: list[str]) -> None:
        if not pieces:
            return
        text = " " + " ".join(pieces)
        b = self.pieces.encode([" ".join(pieces[i:i + _TOGETHER]) for i in range(0, len(pieces), _TOGETHER)],
                               num_threads=1)
        a, b, spelt = self._spell(self.bytes.encode(text), [*chain.from_iterable(b)], text)
        if spelt or len(pieces) == 1:
            self._add(pieces, a, b, spelt)
        else:  # find the pieces that aren't spelt
            half = len(pieces) // 2
            self._learn_together(pieces[:half])
            self._learn_together(pieces[half:])

    def _add(self, pieces: list[str], a: np.ndarray, b: np.ndarray, spelt: bool) -> None:
        first = len(self.held)
        self.held.update(zip(pieces, range(first, first + len(pieces))))
        if not spelt:
            self.numbers = np.concatenate([self.numbers, np.zeros((len(pieces), 5), np.int64)])
            self.texts += [""] * len(pieces) if self.write else []
            self.bounds = np.concatenate([self.bounds, np.full(len(pieces), self.bounds[-1])])
            return
        a_end, b_end = np.cumsum(self.a_length[a]), np.cumsum(self.b_length[b])
        cuts = np.intersect1d(a_end, b_end, assume_unique=True)
        a_group, b_group = np.searchsorted(cuts, a_end), np.searchsorted(cuts, b_end)
        n_a, n_b = np.bincount(a_group), np.bincount(b_group)
        raw = pieces if "".join(pieces).isascii() else [p.encode() for p in pieces]
        ends = np.cumsum(np.fromiter(map(len, raw), np.int64, len(pieces)) + 1)
        piece = np.searchsorted(ends, cuts)  # of each group
        size = len(pieces)
        self.numbers = np.concatenate([self.numbers, np.stack([
            np.bincount(piece, n_a, size), np.bincount(piece, n_b, size), np.bincount(piece, minlength=size),
            np.bincount(piece, n_a * n_b, size), np.ones(size)], axis=1).astype(np.int64)])
        if self.write:
            self._write(a, b, a_group, b_group, piece, size)
        self._pair(a, b, a_group, b_group, piece, size)

    def _write(self, a, b, a_group, b_group, piece, size) -> None:
        """The groups of each piece as text."""
        a_last = np.append(a_group[1:] != a_group[:-1], True)
        b_last = np.append(b_group[1:] != b_group[:-1], True)
        n, m = len(self.a_tokens), len(self.b_tokens)
        code = np.concatenate([a + n * a_last, b + 2 * n + m * b_last])
        order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
        parts = list(map(self.written.__getitem__, code[order].tolist()))
        held = np.bincount(piece[a_group], minlength=size) + np.bincount(piece[b_group], minlength=size)
        at = 0
        for end in np.cumsum(held).tolist():
            self.texts.append("".join(parts[at:end]))
            at = end

    def _pair(self, a, b, a_group, b_group, piece, size) -> None:
        """The linked pairs of each piece and how often it links them.  Equal tokens of a group
        are taken together, so that long repetitions stay small."""
        width = max(len(self.a_tokens), len(self.b_tokens))
        a_code, a_times = _distinct(a_group * width + a)
        b_code, b_times = _distinct(b_group * width + b)
        group = a_code // width
        b_first = np.searchsorted(b_code, group * width)
        n = np.searchsorted(b_code, (group + 1) * width) - b_first
        one, other = np.repeat(np.arange(len(a_code)), n), _ranges(b_first, n)
        pair = a_code[one] % width * len(self.b_tokens) + b_code[other] % width
        times, owner = a_times[one] * b_times[other], piece[group[one]]
        order = np.lexsort((pair, owner))
        pair, times, owner = pair[order], times[order], owner[order]
        new = np.flatnonzero(np.append(True, (pair[1:] != pair[:-1]) | (owner[1:] != owner[:-1])))
        self.pairs = np.concatenate([self.pairs, pair[new]])
        self.times = np.concatenate([self.times, np.add.reduceat(times, new)])
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(
            np.bincount(owner[new], minlength=size))])

    def numbered(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of all texts by number, and how many each text has."""
        cut = [(_CUT.split(t) if _ODD_SPACE.search(t) else t.split(" ")) if t else [] for t in texts]
        if len(self.held) > HELD_PIECES:
            self.clear()
        self.learn([p for p in set().union(*cut) if p not in self.held])
        counts = np.fromiter(map(len, cut), np.int64, len(cut))
        return np.fromiter(map(self.held.__getitem__, chain.from_iterable(cut)), np.int64, int(counts.sum())), counts


def _aligner(paths: tuple[str, str], write: bool) -> Aligner:
    """This process's aligner; tasks of one worker share it."""
    if (*paths, write) not in _aligners:
        _aligners[(*paths, write)] = Aligner(*paths, write)
    return _aligners[(*paths, write)]


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order and how often each occurs."""
    values = np.sort(values)
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.empty(0, np.int64)
    return values[first], np.diff(first, append=len(values))


def _spelt(aligner: Aligner, piece: np.ndarray, text: np.ndarray, size: int) -> np.ndarray:
    """Which texts have pieces, all of them spelt by their tokens."""
    bad = np.bincount(text[aligner.numbers[piece, 4] == 0], minlength=size)
    return (np.bincount(text, minlength=size) > 0) & (bad == 0)


def _collect_batches(paths: tuple[str, str], batches):
    """The linked pairs of a task, each with the number of its documents."""
    aligner, held, size = _aligner(paths, False), [], 0

    def counted():
        pair, at = np.unique(np.concatenate([h[0] for h in held]), return_inverse=True)
        return pair, np.bincount(at, np.concatenate([h[1] for h in held])).astype(np.int64)

    for batch in batches:
        texts = batch.column("text")
        for start, end in slices(texts):
            piece, counts = aligner.numbered(texts[start:end].to_pylist())
            text = np.repeat(np.arange(len(counts)), counts)
            good = _spelt(aligner, piece, text, len(counts))[text]
            distinct, _ = _distinct(text[good] * len(aligner.held) + piece[good])
            text, piece = np.divmod(distinct, max(len(aligner.held), 1))
            first = aligner.bounds[piece]
            n = aligner.bounds[piece + 1] - first
            space = len(aligner.a_tokens) * len(aligner.b_tokens)
            in_text, _ = _distinct(np.repeat(text, n) * space + aligner.pairs[_ranges(first, n)])
            held.append(_distinct(in_text % space))
            size += len(held[-1][0])
            if size > HELD_PAIRS:
                held = [counted()]
                size = len(held[0][0])
                if size > HELD_PAIRS // 2:
                    yield pa.RecordBatch.from_arrays([*map(pa.array, held[0])], ["pair", "docs"])
                    held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([*map(pa.array, counted())], ["pair", "docs"])


def _fill_vector(index, batches):
    """One dense vector: the documents of each pair that a task holds."""
    found = index.value
    vector = np.zeros(len(found.keys), np.int64)
    for batch in batches:
        place = found.find(batch.column("pair").to_numpy())
        np.add.at(vector, place[place >= 0], batch.column("docs").to_numpy()[place >= 0])
    yield pa.RecordBatch.from_arrays([pa.array([vector.tobytes()], pa.binary())], ["vector"])


def linked_pairs(docs: DataFrame, paths: tuple[str, str], slice_pairs: int = SLICE_PAIRS) -> DataFrame:
    """``(pair, docs, part)``: in how many documents each pair of ids is linked.  ``pair`` is the
    id of the first tokenizer times the vocabulary of the second, plus the id of the second;
    each ``part`` holds about ``slice_pairs`` pairs at most."""
    spark = docs.sparkSession
    found = stored(docs.select("text").mapInArrow(partial(_collect_batches, paths), "pair long, docs long"),
                   "task-pairs")
    distinct = stored(found.select("pair").distinct(), "distinct-pairs")
    parts = max(1, -(-distinct.count() // slice_pairs))
    counted = []
    for part in range(parts):
        of_part = F.pmod(F.hash("pair"), F.lit(parts)) == part
        index = PairIndex(distinct.where(of_part).toArrow().column("pair").to_numpy())
        sent = spark.sparkContext.broadcast(index)
        vectors = found.where(of_part).mapInArrow(partial(_fill_vector, sent), "vector binary").rdd
        total = vectors.map(lambda r: np.frombuffer(r.vector, np.int64)).treeReduce(np.add) if len(
            index.keys) else np.empty(0, np.int64)
        table = pa.table({"pair": index.keys.astype(np.int64), "docs": total})
        counted.append(stored(spark.createDataFrame(table).withColumn("part", F.lit(part)), "linked-pairs"))
        sent.destroy()
    out = counted[0]
    for more in counted[1:]:
        out = out.unionByName(more)
    return out


def _look_up_batches(paths: tuple[str, str], sent, names: list[str], first: bool, batches):
    index, docs, best = sent.value
    aligner = _aligner(paths, True)
    for batch in batches:
        texts = batch.column("text")
        for start, end in slices(texts):
            piece, counts = aligner.numbered(texts[start:end].to_pylist())
            size = len(counts)
            text = np.repeat(np.arange(size), counts)
            good = _spelt(aligner, piece, text, size)
            # What each piece of the slice adds, once for all its occurrences.
            used, at = np.unique(piece, return_inverse=True)
            low = aligner.bounds[used]
            n = aligner.bounds[used + 1] - low
            link = _ranges(low, n)
            pair, times, owner = aligner.pairs[link], aligner.times[link], np.repeat(np.arange(len(used)), n)
            place = index.find(pair)
            count = np.where(place >= 0, docs[place], 0) if len(docs) else np.zeros(len(pair), np.int64)
            top = (count > 0) & (count == best[pair // len(aligner.b_tokens)])

            def summed(values):
                """Exact sums for each text."""
                out = np.zeros(size, np.int64)
                np.add.at(out, text, values[at])
                return np.where(good, out, 0)

            def of_pieces(values):
                out = np.zeros(len(used), np.int64)
                np.add.at(out, owner, values)
                return out

            numbers = [summed(aligner.numbers[used, k]) for k in range(4)]
            numbers += [summed(of_pieces(times * top)), summed(of_pieces(times * count))]
            if not first:  # counts of another slice of pairs
                for k in (4, 5):
                    numbers[k] += batch.column(_RESULTS[k])[start:end].to_numpy(zero_copy_only=False)
            ends = np.cumsum(counts).tolist()
            written = list(map(aligner.texts.__getitem__, piece.tolist()))
            groups = ["".join(written[e - c:e])[:-1] if ok else ""
                      for e, c, ok in zip(ends, counts.tolist(), good.tolist())]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c)[start:end] for c in names], *map(pa.array, numbers), pa.array(groups, pa.string())],
                [*names, *_RESULTS])


def align_tokens(docs: DataFrame, paths: tuple[str, str], pairs: DataFrame | None = None,
                 slice_pairs: int = SLICE_PAIRS) -> DataFrame:
    """``docs(text, ...)`` with the numbers of tokens on both sides, of groups and of links, and

    ``n_best``: links whose pair is the most frequent one of its first id, ``count_sum``: the
    documents of the pairs, summed over links, and ``groups``: ``a1,a2|b1;a3|b2,b3`` in order.
    ``pairs`` are counts from ``linked_pairs``, by default those of ``docs`` themselves.
    """
    spark = docs.sparkSession
    pairs = linked_pairs(docs, paths, slice_pairs) if pairs is None else pairs
    rest = [c for c in docs.columns if c.lower() not in {*_RESULTS, "text"}]
    columns = [f"_{i}" for i in range(len(rest))]
    width = sentencepiece.SentencePieceProcessor(model_file=paths[1]).get_piece_size()
    best = np.zeros(len(byte_tokens(paths[0])), np.int64)  # one number for each id
    tops = pairs.groupBy(F.expr(f"pair div {width}").alias("a")).agg(F.max("docs").alias("top")).toArrow()
    best[tops.column("a").to_numpy()] = tops.column("top").to_numpy()
    out = docs.select("text", *[F.col(f"`{c}`").alias(n) for c, n in zip(rest, columns)])
    fields = "".join(f"{n} {docs.schema[c].dataType.simpleString()}, " for c, n in zip(rest, columns))
    numbers = "".join(f"{c} long, " for c in _RESULTS[:-1])
    parts = sorted(r.part for r in pairs.select("part").distinct().collect()) or [0]
    for part in parts:
        table = pairs.where(F.col("part") == part).select("pair", "docs").toArrow()
        index = PairIndex(table.column("pair").to_numpy())
        counts = np.zeros(len(index.keys), np.int64)
        counts[index.find(table.column("pair").to_numpy())] = table.column("docs").to_numpy()
        sent = spark.sparkContext.broadcast((index, counts, best))
        out = out.mapInArrow(partial(_look_up_batches, paths, sent, ["text", *columns], part == parts[0]),
                             f"text string, {fields}{numbers}groups string")
        if part != parts[-1]:
            out = stored(out, "aligned-texts")
    named = {c: F.col(n).alias(c) for c, n in zip(rest, columns)} | {"text": F.col("text")}
    return out.select(*[named[c] for c in docs.columns if c in named], *_RESULTS)


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document how the tokens of both vocabularies cover each other."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    aligned = align_tokens(docs, (tokenizer_path(BYTE_TOKENIZER), tokenizer_path(PIECE_TOKENIZER)))
    return aligned.select("doc_id", *_RESULTS[:-1],
                          F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"))
