"""Secrets among harmless values.  All keys, digests and lines are made up for the test."""

from __future__ import annotations

import hashlib

from formsift.llm.secrets import find_candidates, scan

SECRET = ['{w} = "{v}"', "{w}: {v}", "export {w}={v}"]
HARMLESS = ["commit {v}", "sha256:{v}", "/assets/{v}.js", "see revision {v} of the build"]
LABELLED = "finding string, before string, after string, label int"


def _lines(start, words):
    """``(text, value, label)`` for numbered lines, half of them with a secret."""
    for i in range(start, start + 200):
        value = hashlib.sha1(str(i).encode()).hexdigest()
        form = SECRET[i // 2 % 3] if i % 2 else HARMLESS[i // 2 % 4]
        yield "The notes say " + form.format(w=words[i % len(words)], v=value), value, i % 2


def _labelled(spark, lines):
    rows = spark.createDataFrame([(label, text) for text, _, label in lines], "doc_id int, text string")
    return find_candidates(rows).selectExpr("finding", "before", "after", "doc_id label")


def test_secrets_in_unseen_lines_are_told_from_digests(spark):
    labelled = _labelled(spark, _lines(0, ["api_key", "token", "password"]))
    unseen = list(_lines(1000, ["client_secret", "auth", "private_key"]))
    docs = spark.createDataFrame([(i, t, "x") for i, (t, _, _) in enumerate(unseen)] + [(900, None, "x"), (901, "", "x")],
                                 "doc_id long, text string, probability string")
    found = {r["finding"] for r in scan(docs, labelled).collect()}
    true = {v for _, v, label in unseen if label}
    assert len(found & true) >= 0.95 * len(true) and len(found - true) <= 0.05 * len(true)


def test_empty_tables_and_labels_of_one_kind(spark):
    docs = spark.createDataFrame([(1, "token = " + "a1B2" * 8), (1, "token = " + "a1B2" * 8)], "doc_id long, text string")
    none = spark.createDataFrame([], LABELLED)
    assert scan(docs.limit(0), none).count() == 0
    for labelled in (none, spark.createDataFrame([("a1B2" * 8, "key ", "", 1)], LABELLED)):
        assert [(r["doc_id"], r["probability"]) for r in scan(docs, labelled).collect()] == [(1, 0.5)] * 2
