"""Stretches of words that repeat with a fixed period, found with suffix trees.

A run is a stretch of consecutive words whose smallest period ``q`` fits into it at least
``MIN_REPEATS`` times, that has at least ``MIN_WORDS`` words, and that neither neighbour
extends.  Every run contains its Lyndon root: a word sequence that is the longest Lyndon word
at its position, in the order of words or in the reverse order.  So one candidate for each
position and order is enough.  Each is extended to both sides by the longest common extension
of two positions, which is the depth of their lowest common ancestor in a suffix tree: in the
tree of the text to the right, in that of its reversal to the left.  The ancestors' depths are
minima over ranges of an Euler tour.

Trees are built only over parts of a text where three-word windows return soon enough, again
and again; a run can't lie elsewhere.  The parts of several texts share one tree, parted by
words that occur once.

Defined results: null, empty and blank texts have no runs and collapse to an empty text;
words are compared exactly, with case; repeated rows are treated alike; further columns pass
through, except those named like a result, which it replaces.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formsift.llm.texts import slices, text_bytes, word_numbers

MIN_WORDS = 6
MIN_REPEATS = 4
_WINDOW = 3  # words that have to return for a place to be looked at

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_RUN_SQL = "struct<start: bigint, length: bigint, period: bigint>"


class SuffixTree:
    """Ukkonen's tree of a sequence of positive numbers, with constant-time common extensions.

    Node ``i`` below ``size`` is the leaf of the suffix at ``i``; the others are inner nodes,
    the root first.  An edge is found by its upper node and first word, and reads its words
    from ``head``, the start of any suffix that passes through the lower node.
    """

    def __init__(self, words: np.ndarray):
        text = [*words.tolist(), 0]  # the end is a word of its own, smaller than all others
        self.size = size = len(text)
        self.base = base = int(words.max(initial=0)) + 1
        depth, head = list(range(size, 0, -1)), list(range(size))
        root = size
        depth.append(0)
        head.append(0)
        link = {root: root}
        edges: dict[int, int] = {}
        node, edge, along, waiting, leaf = root, 0, 0, 0, 0
        for at, word in enumerate(text):
            waiting += 1
            newest = 0  # the inner node that still lacks its suffix link
            while waiting:
                if not along:
                    edge = at
                key = node * base + text[edge]
                below = edges.get(key)
                if below is None:
                    edges[key] = leaf
                    inner = node
                else:
                    top = depth[node]
                    span = depth[below] - top
                    if along >= span:
                        node, edge, along = below, edge + span, along - span
                        continue
                    other = text[head[below] + top + along]
                    if other == word:
                        along += 1
                        if newest:
                            link[newest] = node
                        break
                    inner = len(depth)
                    depth.append(top + along)
                    head.append(head[below])
                    edges[key] = inner
                    edges[inner * base + other] = below
                    edges[inner * base + word] = leaf
                if newest:
                    link[newest] = inner
                newest = inner if inner != node else 0
                leaf += 1
                waiting -= 1
                if node == root:
                    if along:
                        along -= 1
                        edge = at - waiting + 1
                else:
                    node = link[node]
        self.depth = np.array(depth, np.int64)
        self.keys = np.fromiter(edges.keys(), np.int64, len(edges))
        self.below = np.fromiter(edges.values(), np.int64, len(edges))
        self._tour()

    def _walk(self, reverse: bool) -> tuple[np.ndarray, np.ndarray]:
        """Nodes in the order of a walk from the root, and the upper node of every node.
        In reverse order of words the end still comes first."""
        above, word = np.divmod(self.keys, self.base)
        if reverse:
            word = np.where(word > 0, self.base - word, 0)
        order = np.lexsort((-word, above))  # the last one on the stack is visited first
        children, above = self.below[order], above[order]
        inner = np.arange(self.size, len(self.depth) + 1)
        bounds = np.searchsorted(above, inner).tolist()
        kids = children.tolist()
        out, stack, size = [], [self.size], self.size
        while stack:
            node = stack.pop()
            out.append(node)
            if node >= size:
                stack += kids[bounds[node - size]:bounds[node - size + 1]]
        upper = np.full(len(self.depth), self.size)
        upper[children] = above
        return np.array(out), upper

    def _tour(self) -> None:
        """The depths met on an Euler tour, and where each leaf is met."""
        nodes, upper = self._walk(reverse=False)
        # Between two children the tour passes their upper node again.
        again = np.concatenate([[False], upper[nodes[1:]] != nodes[:-1]])
        place = np.arange(len(nodes)) + np.cumsum(again)
        self.tour = np.empty(len(nodes) + int(again.sum()), np.int64)
        self.tour[place] = self.depth[nodes]
        self.tour[place[again] - 1] = self.depth[upper[nodes[again]]]
        self.met = np.empty(len(self.depth), np.int64)
        self.met[nodes] = place
        self.order = nodes[nodes < self.size]

    def ranks(self, reverse: bool) -> np.ndarray:
        """The place of every suffix in the order of words, or in the reverse order."""
        order = self.order
        if reverse:
            nodes, _ = self._walk(reverse=True)
            order = nodes[nodes < self.size]
        rank = np.empty(self.size, np.int64)
        rank[order] = np.arange(self.size)
        return rank

    def common(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """How many words the suffixes at ``one`` and ``other`` share at their start."""
        a, b = self.met[one], self.met[other]
        low, high = np.minimum(a, b), np.maximum(a, b) + 1
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        out = np.empty(len(one), np.int64)
        # Minima over 2**k visits; only one level is held at a time.
        minima = self.tour
        for k in range(int(level.max(initial=-1)) + 1):
            if k:
                half = 1 << (k - 1)
                minima = np.minimum(minima[:-half], minima[half:])
            at = np.flatnonzero(level == k)
            out[at] = np.minimum(minima[low[at]], minima[high[at] - (1 << k)])
        return out


def _lyndon_lengths(rank: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word at each position: up to the next smaller suffix."""
    ranks = rank.tolist()
    end = len(ranks) - 1  # the suffix that holds the end only; the smallest
    after, stack = [0] * end, [end]
    for i in range(end - 1, -1, -1):
        r = ranks[i]
        while ranks[stack[-1]] > r:
            stack.pop()
        after[i] = stack[-1] - i
        stack.append(i)
    return np.array(after, np.int64)


def runs_of(words: np.ndarray) -> np.ndarray:
    """All runs of a sequence of positive numbers, as rows (start, length, period)."""
    size = len(words)
    if size < MIN_WORDS:
        return np.empty((0, 3), np.int64)
    ahead, back = SuffixTree(words), SuffixTree(words[::-1])
    found = []
    at = np.arange(size)
    for reverse in (False, True):
        period = _lyndon_lengths(ahead.ranks(reverse))
        right = ahead.common(at, at + period)
        # The words before a position are the suffix of the reversal at size - position.
        left = back.common(size - at, size - at - period)
        length = left + period + right
        keep = (length >= MIN_REPEATS * period) & (length >= MIN_WORDS)
        found.append(np.stack([at - left, length, period], axis=1)[keep])
    return np.unique(np.concatenate(found), axis=0)


def _places(words: np.ndarray, text: np.ndarray) -> list[tuple[int, int]]:
    """Ranges of words that hold all runs; ``text`` numbers the text of each word."""
    n = len(words) - _WINDOW + 1
    if n < 1:
        return []
    code = words[:n]
    for k in range(1, _WINDOW):
        code = np.unique(code, return_inverse=True)[1] * (int(words.max()) + 1) + words[k:k + n]
    inside = np.flatnonzero(text[:n] == text[_WINDOW - 1:])
    code = np.unique(code[inside], return_inverse=True)[1] + text[inside] * (n + 1)
    order = np.argsort(code, kind="stable")
    same = code[order[1:]] == code[order[:-1]]
    again = inside[order[1:][same]]
    gap = again - inside[order[:-1][same]]
    order = np.argsort(again)
    again, gap = again[order], gap[order]
    found = []
    reach = 1
    # A run of a period up to ``reach`` and over half of it shows as a stretch of windows that
    # all returned within ``reach`` words.
    while len(again) and reach <= len(words):
        near = again[gap <= reach]
        if len(near):
            cut = np.flatnonzero(np.diff(near) != 1)
            first = near[np.concatenate([[0], cut + 1])]
            last = near[np.concatenate([cut, [len(near) - 1]])]
            long = last - first + 1 >= (MIN_REPEATS - 1) * (reach // 2 + 1) - _WINDOW + 1
            begin = np.searchsorted(text, text[first[long]])  # no further than the text's start
            found += zip(np.maximum(first[long] - reach, begin).tolist(),
                         (last[long] + _WINDOW).tolist())
        reach *= 2
    merged: list[tuple[int, int]] = []
    for start, end in sorted(found):
        if merged and start < merged[-1][1] and text[start] == text[merged[-1][0]]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def text_runs(words: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """The runs of each of several texts, given all their words and the words of each."""
    text = np.repeat(np.arange(len(counts)), counts)
    none = np.empty((0, 3), np.int64)
    out = [none] * len(counts)
    places = _places(words, text)
    if not places:
        return out
    top = int(words.max()) + 2
    parts, origin = [], []
    for k, (start, end) in enumerate(places):
        parts += [words[start:end] + 1, [top + k]]
        origin.append(np.arange(start, end + 1))
    joined = np.unique(np.concatenate(parts), return_inverse=True)[1] + 1
    runs = runs_of(joined)
    runs[:, 0] = np.concatenate(origin)[runs[:, 0]]
    owner = text[runs[:, 0]]
    runs[:, 0] -= (np.cumsum(counts) - counts)[owner]
    order = np.lexsort((runs[:, 2], runs[:, 0], owner))
    runs, owner = runs[order], owner[order]
    for i in np.unique(owner).tolist():
        out[i] = runs[owner == i]
    return out


def _collapsed(text: bytes, runs: np.ndarray) -> bytes:
    """The words of a text without the repeats in its runs."""
    words = text.split()
    if not len(runs):
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    keep = np.flatnonzero(np.cumsum(change)[:-1] == 0)
    return b" ".join([words[i] for i in keep.tolist()])


def _run_batches(batches):
    for batch in batches:
        texts = batch.column("text")
        for start, end in slices(texts):
            raw = text_bytes(texts, start, end)
            found = text_runs(*word_numbers(raw))
            rows = [[dict(zip(("start", "length", "period"), r)) for r in runs.tolist()] for runs in found]
            # The exact ratio decides; of equals the first, then the shorter period.
            top = [max(r, key=lambda x: (Fraction(x["length"], x["period"]), -x["start"], -x["period"]),
                       default=None) for r in rows]
            short = [_collapsed(t, r) for t, r in zip(raw, found)]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(i)[start:end] for i in range(1, batch.num_columns)],
                 pa.array(rows, pa.list_(_RUN)), pa.array(top, _RUN), pa.array(short, pa.binary()).cast(pa.string())],
                [*batch.schema.names[1:], "runs", "top_run", "collapsed_text"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with, for its column ``text``:

    ``runs``: all runs by start and period, ``top_run``: the one that repeats most often (null
    without runs), ``collapsed_text``: the words joined by single spaces, where each run is cut
    down to its first period.
    """
    added = {"runs", "top_run", "collapsed_text"}
    rest = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in added]
    # Texts come first under a name of their own place, so that further columns can't clash.
    given = docs.select(F.col("text"), *[c.alias(f"_{i}") for i, c in enumerate(rest)])
    kept = docs.select(*rest).schema
    fields = "".join(f"_{i} {f.dataType.simpleString()}, " for i, f in enumerate(kept))
    out = given.mapInArrow(_run_batches, f"{fields}runs array<{_RUN_SQL}>, top_run {_RUN_SQL}, "
                                         "collapsed_text string")
    return out.select(*[F.col(f"_{i}").alias(f.name) for i, f in enumerate(kept)],
                      "runs", "top_run", "collapsed_text")
