"""Quality rules and lines that a host repeats."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from formsift.llm.line_frequency import apply_line_rules, repeated_words

SCHEMA = "doc_id long, source string, text string, kept string"


def _own(i: int, n: int = 60) -> str:
    """Made-up words that no other document holds."""
    return " ".join(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(n))


def test_repeated_words_match_a_plain_count():
    texts = ["a b c a b c x", "a b", "", "z z z z", "a b c", "A b c a b c"]
    for text, got in zip(texts, repeated_words([t.encode() for t in texts]).tolist()):
        words = text.split()
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        assert got == len({i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)})


def test_frequent_lines_of_one_host_go(spark):
    notice = "All rights reserved, page {} of this site"
    rows = [(i, "a", f"{notice.format(i)}\n{_own(i)}", "x") for i in range(12)]
    rows += [(100 + i, "b", f"{notice.format(i)}\n{_own(100 + i)}", "x") for i in range(10)]
    got = {r.doc_id: r for r in apply_line_rules(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [got[i].lines_removed for i in range(12)] == [0] + [1] * 11  # the first one keeps it
    assert got[5].text == _own(5)
    assert all(got[100 + i].lines_removed == 0 for i in range(10))  # no more than ten documents
    assert all(r.kept for r in got.values())


def test_depleted_documents_are_rejected_but_the_first_copy_stays(spark):
    rows = [(i, "a", _own(3), "x") for i in range(30)] + [(99, "a", _own(5), "x")]
    got = {r.doc_id: r for r in apply_line_rules(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert sorted(i for i, r in got.items() if r.kept) == [0, 99]
    assert not got[7].base_failed and got[7].n_words == 60 and got[7].n_words_left == 0


def test_repeated_rows_count_once(spark):
    rows = [(i % 4, None, f"the same line\n{_own(i % 4)}", "x") for i in range(40)]
    assert all(r.lines_removed == 0 for r in apply_line_rules(spark.createDataFrame(rows, SCHEMA)).collect())


def test_odd_rows(spark):
    rows = [(1, "a", None, "x"), (2, None, "", None), (None, "a", " \n\n ", "x"), (3, "a", "#1 | $\n#1 | $\n\n", "x"),
            (4, "a", "y" * 3_000_000, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    out = apply_line_rules(docs)
    assert out.columns[:3] == ["doc_id", "source", "text"] and out.columns.count("kept") == 1
    got = {r.doc_id: r for r in out.collect()}
    assert len(got) == 5 and not any(r.kept for r in got.values())
    assert got[1].text is None and got[None].text == " \n\n "
    assert (got[3].n_words, got[3].word_chars, got[3].n_symbols, got[3].n_dup_lines) == (6, 8, 6, 1)
    assert got[4].word_chars == 3_000_000
    assert apply_line_rules(docs.limit(0)).count() == 0
    assert apply_line_rules(docs.drop("source"), host=F.lit("one")).count() == 5
