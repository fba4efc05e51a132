"""Periodic runs of words against a brute-force search over all periods."""

from __future__ import annotations

import random

import numpy as np

from formsift.llm.periodic_runs import SuffixTree, periodic_runs, runs_of, text_runs

RNG = random.Random(7)


def _brute(words: list) -> list[tuple[int, int, int]]:
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            end = i
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end + q - i
            run = words[i:i + length]
            if length >= max(6, 4 * q) and end > i and not any(
                    run[r:] == run[:-r] for r in range(1, q)):
                found.append((i, length, q))
            i = max(end, i + 1)
    return sorted(found)


def _words() -> list[int]:
    out = [RNG.randrange(RNG.choice([1, 2, 3, 6])) for _ in range(RNG.randrange(30))]
    if out and RNG.random() < 0.6:
        at = RNG.randrange(len(out))
        part = out[at:at + RNG.randint(1, 6)]
        out = out[:at] + part * RNG.randint(1, 6) + out[at:at + 3]
    return out


def test_runs_match_brute_force():
    for _ in range(600):
        texts = [_words() for _ in range(RNG.randint(1, 4))]
        found = text_runs(np.array(sum(texts, []), np.int64), np.array([len(t) for t in texts]))
        for text, runs in zip(texts, found):
            assert [tuple(r) for r in runs.tolist()] == _brute(text)


def test_common_extensions_match_a_direct_comparison():
    words = [RNG.randrange(3) + 1 for _ in range(80)]
    tree = SuffixTree(np.array(words))
    for _ in range(300):
        i, j = RNG.sample(range(80), 2)
        length = 0
        while max(i, j) + length < 80 and words[i + length] == words[j + length]:
            length += 1
        assert tree.common(np.array([i]), np.array([j])).tolist() == [length]


def test_one_long_run_of_one_word():
    assert runs_of(np.ones(50_000, np.int64)).tolist() == [[0, 50_000, 1]]


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", None), (3, " \n\t", "x"), (4, "go go\ngo  go go go", "x"),
            (4, "go go\ngo  go go go", "x"), (None, "So A b A b A b A b a", "x"), (5, "go " * 5, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = periodic_runs(docs).collect()
    assert len(got) == len(rows) and got[0].runs == [] and got[0].collapsed_text == ""
    by_id = {r.doc_id: r for r in got}
    assert by_id[4].top_run == (0, 6, 1) and by_id[4].collapsed_text == "go"
    assert by_id[None].top_run == (1, 8, 2) and by_id[None].collapsed_text == "So A b a"
    assert by_id[5].top_run is None and by_id[5].collapsed_text == "go go go go go"
    assert periodic_runs(docs.limit(0)).count() == 0


def test_ties_go_to_the_first_run(spark):
    docs = spark.createDataFrame([("b " * 6 + "c " * 6,)], "text string")
    row = periodic_runs(docs).first()
    assert [tuple(r) for r in row.runs] == [(0, 6, 1), (6, 6, 1)] and row.top_run == (0, 6, 1)
