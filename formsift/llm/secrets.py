"""Secrets in texts: candidates by shape, and a random forest that removes false positives.

A candidate is a long run of the characters that keys and tokens are made of.  Most are no
secrets but hashes, paths, identifiers or long words.  The forest judges each by its length, its
transitions between kinds of characters, the share of it that dictionary words cover, the path
it stands in, and the words next to it.  It learns from labelled findings.

Everything runs as DataFrame expressions and Spark's own learning library.  Defined results:
null and empty texts have no findings; repeated rows have findings of their own; columns other
than those named are ignored; without labelled findings of both kinds nothing tells them apart, and
every candidate is returned with the probability 0.5.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CHARS = r"A-Za-z0-9_+/\-"
CANDIDATE = rf"(?<![{_CHARS}])[{_CHARS}]{{16,}}+={{0,2}}"
CONTEXT_CHARS = 40
DICTIONARY_WORDS = 1000
FITTED_FINDINGS = 20_000  # labelled findings that the forest is fitted on, at most

_SECRET_WORDS = "token|secret|passw|api.?key|access.?key|private|credential|auth|bearer|signature"
_HARMLESS_WORDS = "commit|sha[0-9]|md5|checksum|digest|hash|revision|uuid|build|version|example|etag"


def find_candidates(docs: DataFrame) -> DataFrame:
    """``(doc_id, finding, before, after)`` for each candidate of ``docs(doc_id, text)``; the last
    two are the characters next to it."""
    between = F.split("text", CANDIDATE, -1)
    around = F.zip_with(between, F.slice(between, F.lit(2), F.size(between)), lambda a, b: F.struct(
        F.right(a, F.lit(CONTEXT_CHARS)).alias("before"), F.left(b, F.lit(CONTEXT_CHARS)).alias("after")))
    found = F.zip_with(F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)), around,
                       lambda x, y: F.struct(x.alias("finding"), y["before"].alias("before"), y["after"].alias("after")))
    return (docs.where(F.col("text").rlike(CANDIDATE)).select("doc_id", F.explode(found).alias("x"))
                .select("doc_id", "x.*").where("finding is not null"))


def common_words(docs: DataFrame, words: int = DICTIONARY_WORDS) -> list[str]:
    """The most frequent words of four letters and more, counted over all documents."""
    each = docs.select(F.explode(F.split(F.lower("text"), "[^a-z]+")).alias("word"))
    ranked = each.where("length(word) >= 4").groupBy("word").count().orderBy(F.desc("count"), "word")
    return [r["word"] for r in ranked.limit(words).collect()]


def _features(dictionary: list[str]) -> dict[str, Column]:
    x, before, after = F.col("finding"), F.lower("before"), F.lower("after")
    size = F.length(x)
    runs = F.regexp_replace(F.regexp_replace(F.regexp_replace(x, "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "9")
    letters = F.split(F.lower(x), "[^a-z]+")
    known = F.array(*[F.lit(w) for w in dictionary]).cast("array<string>")
    covered = F.filter(letters, lambda w: F.array_contains(known, w))
    return {
        "length": size,
        "transitions": (F.length(runs) - 1) / size,
        "digit_share": F.length(F.regexp_replace(x, "[^0-9]", "")) / size,
        "upper_share": F.length(F.regexp_replace(x, "[^A-Z]", "")) / size,
        "distinct_share": F.size(F.array_distinct(F.split(x, ""))) / size,
        "coverage": F.length(F.array_join(covered, "")) / size,
        "longest_letters": F.array_max(F.transform(letters, F.length)),
        "slashes": F.length(F.regexp_replace(x, "[^/]", "")),
        "dashes": F.length(F.regexp_replace(x, "[^-]", "")),
        "in_path": before.rlike(r"(?:https?:|[/.])[^\s\"'=]*$"),
        "has_extension": after.rlike(r"^\.[a-z]{2,4}(?![a-z])"),
        "secret_word": before.rlike(_SECRET_WORDS),
        "harmless_word": before.rlike(_HARMLESS_WORDS),
        "assigned": before.rlike(r"[=:]\s*[\"']?$"),
        "quoted": before.rlike(r"[\"']$") & after.rlike(r"^[\"']"),
    }


def with_features(findings: DataFrame, dictionary: list[str]) -> DataFrame:
    return findings.select("*", *[c.cast("double").alias(f"f_{n}") for n, c in _features(dictionary).items()])


def fit_filter(labelled: DataFrame, dictionary: list[str], limit: int = FITTED_FINDINGS) -> PipelineModel | None:
    """A forest fitted on ``(finding, before, after, label)``, label 1 for true secrets; of more
    than ``limit`` findings those with the smallest hashes are used.  None without both labels."""
    drawn = labelled.where("label is not null and finding is not null").orderBy(
        F.xxhash64("finding", "before", "after")).limit(limit)
    if drawn.select("label").distinct().count() < 2:
        return None
    rows = with_features(drawn.withColumn("label", F.col("label").cast("double")), dictionary)
    names = [c for c in rows.columns if c.startswith("f_")]
    forest = RandomForestClassifier(numTrees=40, maxDepth=8, seed=7, featuresCol="features", labelCol="label")
    return Pipeline(stages=[VectorAssembler(inputCols=names, outputCol="features", handleInvalid="keep"),
                            forest]).fit(rows)


def judge(findings: DataFrame, model: PipelineModel | None, dictionary: list[str]) -> DataFrame:
    """``findings`` with ``probability`` of being a true secret, 0.5 without a model."""
    if model is None:
        return findings.withColumn("probability", F.lit(0.5))
    judged = model.transform(with_features(findings, dictionary))
    return judged.select(*findings.columns, vector_to_array("probability")[1].alias("probability"))


def scan(docs: DataFrame, labelled: DataFrame, least: float = 0.5) -> DataFrame:
    """``(doc_id, finding, probability)`` for the secrets of ``docs(doc_id, text)``, with false
    positives removed by what ``labelled`` teaches."""
    dictionary = common_words(docs)
    judged = judge(find_candidates(docs), fit_filter(labelled, dictionary), dictionary)
    return judged.where(F.col("probability") >= least).select("doc_id", "finding", "probability")
