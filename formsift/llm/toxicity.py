"""Toxicity by a factorization machine over hashed terms.

A text is the set of its bare, lower-cased terms, hashed into a fixed number of buckets.
Besides a weight for each term, the machine learns a short vector for each; the product of
two vectors is the weight of their pair, so an insult next to the mention of a group can
count for more than both alone, and a term that is harmless in company can be told apart.

A bounded sample of labelled texts chooses the buckets and fits the machine, which is then applied
to every text in full.

Defined results: null and empty texts get the score of a text without known terms; without
labels of both kinds every text scores 0.5; other columns pass through untouched.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsift.llm.labelled import held_out, label_votes, training_documents
from formsift.llm.texts import NOT_ALNUM, hash_words, read_table, slices, text_bytes

BUCKETS = 1 << 20
TERMS = 4096            # buckets that the machine knows, at most
MIN_DOCS = 3            # labelled texts that a term must occur in
MIN_CONTRAST = 4.0      # standard errors between its shares of the two kinds of text
FACTORS = 8
SAMPLE_DOCS = 20_000    # labelled texts of each kind that the machine is fitted on, at most
EPOCHS = 12             # passes over the sample; small samples get more
LEAST_STEPS = 150_000


def _buckets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    words, counts = hash_words(texts, NOT_ALNUM)
    return (words % np.uint64(BUCKETS)).astype(np.int64), counts


def _term_batches(batches):
    """``(doc, label, terms)`` with the distinct buckets of each text."""
    for batch in batches:
        for start, end in slices(batch.column("text")):
            flat, counts = _buckets(text_bytes(batch.column("text"), start, end))
            ends = np.cumsum(counts)
            terms = [np.unique(flat[e - n:e]).astype(np.int32) for e, n in zip(ends, counts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("draw")[start:end], batch.column("label")[start:end],
                 pa.array(terms, pa.list_(pa.int32()))], ["draw", "label", "terms"])


class FactorizationMachine:
    """Second-order machine for sets of terms, trained with AdaGrad on the logistic loss."""

    def __init__(self, terms: np.ndarray, seed: int = 7):
        self.terms = np.sort(terms)
        self.bias = 0.0
        self.linear = np.zeros(len(terms))
        self.vectors = np.random.default_rng(seed).normal(0, 0.01, (len(terms), FACTORS))

    def places(self, buckets: np.ndarray) -> np.ndarray:
        """Position of each bucket among the known terms, -1 for the others."""
        at = np.searchsorted(self.terms, buckets)
        at[at == len(self.terms)] = 0
        return np.where(self.terms[at] == buckets, at, -1) if len(self.terms) else at * 0 - 1

    def raw(self, known: np.ndarray) -> float:
        v = self.vectors[known]
        pairs = 0.5 * float((v.sum(0) ** 2 - (v ** 2).sum(0)).sum())
        return self.bias + float(self.linear[known].sum()) + pairs

    def fit(self, rows: list[np.ndarray], y: np.ndarray, epochs: int = EPOCHS,
            rate: float = 0.1, decay: float = 1e-4) -> None:
        rng = np.random.default_rng(11)
        self.bias = float(np.log(max(y.mean(), 1e-3) / max(1 - y.mean(), 1e-3)))
        seen_linear = np.full(len(self.linear), 1e-2)
        seen_vectors = np.full(self.vectors.shape, 1e-2)
        for _ in range(max(epochs, LEAST_STEPS // len(rows))):
            for i in rng.permutation(len(rows)):
                known = rows[i]
                p = 1 / (1 + np.exp(-np.clip(self.raw(known), -30, 30)))
                slope = p - y[i]
                if abs(slope) < 1e-3 or not len(known):
                    continue
                v = self.vectors[known]
                for values, seen, grad in (
                        (self.linear, seen_linear, slope + decay * self.linear[known]),
                        (self.vectors, seen_vectors, slope * (v.sum(0) - v) + decay * v)):
                    seen[known] += grad ** 2
                    values[known] -= rate * grad / np.sqrt(seen[known])


def fit_toxicity(docs: DataFrame, labels: DataFrame,
                 sample_docs: int = SAMPLE_DOCS) -> FactorizationMachine | None:
    """Fit on at most ``sample_docs`` documents of each value of ``labels.toxic``; None where one
    of the values has none."""
    labelled = training_documents(docs, label_votes(labels, "toxic"), sample_docs)
    rows = labelled.select(F.xxhash64("doc_id", "text").alias("draw"), "label", "text").mapInArrow(
        _term_batches, "draw long, label int, terms array<int>")
    rows = rows.persist()
    total = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if set(total) != {0, 1}:
        rows.unpersist()
        return None
    # Terms whose share differs most between the two kinds, in standard errors.
    n0, n1 = float(total[0]), float(total[1])
    shares = rows.select("label", F.explode("terms").alias("term")).groupBy("term").agg(
        F.sum("label").alias("c1"), F.count(F.lit(1)).alias("c")).where(F.col("c") >= MIN_DOCS)
    both = (F.col("c") + 1.0) / (n0 + n1 + 2.0)
    apart = F.abs(F.col("c1") / n1 - (F.col("c") - F.col("c1")) / n0)
    contrast = apart / F.sqrt(both * (1.0 - both) * (1 / n0 + 1 / n1))
    ranked = shares.select("term", contrast.alias("contrast")).where(
        F.col("contrast") >= MIN_CONTRAST).orderBy(F.desc("contrast"), "term")
    machine = FactorizationMachine(np.array(
        [r["term"] for r in ranked.limit(TERMS).collect()], dtype=np.int64))
    # Terms that the machine doesn't know stay on the executors.
    keep = F.array_intersect("terms", F.lit([int(t) for t in machine.terms]).cast("array<int>"))
    known, y = [], []
    for kind in (0, 1):
        drawn = rows.where(F.col("label") == kind).select("draw", keep.alias("terms"))
        for r in sorted(drawn.collect(), key=lambda r: (r["draw"], r["terms"])):
            at = machine.places(np.array(r["terms"], dtype=np.int64))
            known.append(at[at >= 0])
            y.append(float(kind))
    rows.unpersist()
    machine.fit(known, np.array(y))
    return machine


def score_toxicity(docs: DataFrame, machine: FactorizationMachine | None) -> DataFrame:
    """``docs`` with a column ``toxicity`` between 0 and 1 (higher is more toxic), in place of
    one of that name."""
    docs = docs.drop("toxicity")
    schema = docs.withColumn("toxicity", F.lit(0.0)).schema

    def run(batches):
        for batch in batches:
            scores = []
            for start, end in slices(batch.column("text")):
                flat, counts = _buckets(text_bytes(batch.column("text"), start, end))
                if machine is None:
                    scores += [0.5] * (end - start)
                    continue
                at, row = machine.places(flat), np.repeat(np.arange(end - start), counts)
                pairs = np.unique(row[at >= 0] * np.int64(BUCKETS) + at[at >= 0])
                cuts = np.searchsorted(pairs // BUCKETS, np.arange(end - start + 1))
                for a, b in zip(cuts, cuts[1:]):
                    z = machine.raw(pairs[a:b] % BUCKETS)
                    scores.append(float(1 / (1 + np.exp(-np.clip(z, -30, 30)))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             [*batch.schema.names, "toxicity"])
    return docs.mapInArrow(run, schema)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, judged from labelled documents."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    machine = fit_toxicity(docs, read_table(spark, root, "labels"))
    score = F.col("toxicity")
    return score_toxicity(docs, machine).select(
        "doc_id", held_out().alias("held_out"), score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"))
