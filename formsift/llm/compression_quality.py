"""Text quality by compression with two dictionaries.

One zstandard dictionary is built from well-rated texts, one from badly rated texts.  A text
that resembles the good ones compresses better with the good dictionary.  Texts are compressed
in blocks, so that the dictionary matters as much at the end of a long text as at its start.
The difference of the two compressed sizes, normalised by their sum, and the compression
ratios go through a logistic calibration fitted on labelled texts that are in neither
dictionary.

Defined results: null and empty texts score ``EMPTY_SCORE``; a corpus without labels of both
kinds gives every text the score 0.5; repeated rows get equal scores; other columns pass
through untouched.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsift.llm.labelled import fit_logistic, held_out, label_votes, training_documents
from formsift.llm.texts import read_table, stored

SAMPLE_DOCS = 4000      # labelled texts of each kind that the model is fitted on, at most
DICTIONARY_BYTES = 112_640
BLOCK_BYTES = 2048
LEVEL = 3
ACCEPT_SCORE = 0.3
EMPTY_SCORE = 0.0


def _compressors(dictionaries: tuple[bytes, bytes]) -> list[zstandard.ZstdCompressor]:
    out = []
    for raw in dictionaries:
        held = zstandard.ZstdCompressionDict(raw)
        held.precompute_compress(level=LEVEL)
        out.append(zstandard.ZstdCompressor(
            level=LEVEL, dict_data=held, write_content_size=False, write_checksum=False,
            write_dict_id=False))
    return out


def _features(text: bytes, compressors: list[zstandard.ZstdCompressor]) -> list[float]:
    bad, good = (sum(len(c.compress(text[i:i + BLOCK_BYTES]))
                     for i in range(0, len(text), BLOCK_BYTES)) for c in compressors)
    difference, ratio = (bad - good) / (bad + good), good / len(text)
    return [difference, ratio, ratio * ratio, difference * ratio, bad / len(text),
            1 / (1 + len(text) / 200)]


class QualityModel:
    """Two dictionaries and the calibration weights; small enough to ship with every task."""

    def __init__(self, dictionaries: tuple[bytes, bytes] | None, weights: np.ndarray | None):
        self.dictionaries, self.weights = dictionaries, weights

    def scores(self, texts: list[bytes], compressors: list) -> list[float]:
        if self.weights is None:
            return [0.5] * len(texts)
        out = []
        for text in texts:
            if not text:
                out.append(EMPTY_SCORE)
                continue
            z = float(np.dot(self.weights[:-1], _features(text, compressors)) + self.weights[-1])
            out.append(1 / (1 + np.exp(-max(-30.0, min(30.0, z)))))
        return out


def fit_quality(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> QualityModel:
    """Fit on the whole texts of at most ``sample_docs`` documents of each value of
    ``labels.quality``.  Half of them build the dictionaries, the others calibrate."""
    votes = label_votes(labels, "quality")
    draw = F.xxhash64("doc_id", "text")
    rows = stored(training_documents(docs, votes, sample_docs).select("label", "text", draw.alias("draw")),
                  "rated-texts")
    builds = F.col("draw") % 2 == 0
    samples: dict[int, list[bytes]] = {0: [], 1: []}
    for r in rows.where(builds).sort("draw").toLocalIterator():
        text = r["text"].encode()
        samples[r["label"]] += [text[i:i + BLOCK_BYTES] for i in range(0, len(text), BLOCK_BYTES)]
    if min(map(len, samples.values())) < 4:
        return QualityModel(None, None)
    dictionaries = (_dictionary(samples[0]), _dictionary(samples[1]))

    def measure(batches):
        compressors = _compressors(dictionaries)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("draw"), batch.column("label"), pa.array(
                [_features(t.as_py(), compressors) for t in batch.column("text").cast(pa.binary())],
                pa.list_(pa.float64()))], ["draw", "label", "x"])
    measured = sorted(rows.where(~builds).mapInArrow(measure, "draw long, label int, x array<double>").collect())
    y = np.array([float(r["label"]) for r in measured])
    if len(set(y)) < 2:
        return QualityModel(None, None)
    weights = fit_logistic(np.array([r["x"] for r in measured]), y, ridge=1e-6)
    # Both kinds were drawn up to the same number: restore the corpus's own odds.
    total = {r["label"]: r["count"] for r in votes.groupBy("label").count().collect()}
    weights[-1] += np.log(total[1] / total[0]) - np.log((y == 1).sum() / (y == 0).sum())
    return QualityModel(dictionaries, weights)


def _dictionary(samples: list[bytes]) -> bytes:
    size = min(DICTIONARY_BYTES, max(1024, sum(map(len, samples)) // 8))
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:  # too little text to find segments in: use the text itself
        return b"\n".join(samples)[:size]


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with a column ``quality_score`` between 0 and 1 (higher is better), in place of
    one of that name."""
    docs = docs.drop("quality_score")
    schema = docs.withColumn("quality_score", F.lit(0.0)).schema

    def run(batches):
        compressors = _compressors(model.dictionaries) if model.dictionaries else []
        for batch in batches:
            column = batch.column("text").cast(pa.binary())
            scores = [model.scores([t.as_py() or b""], compressors)[0] for t in column]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             [*batch.schema.names, "quality_score"])
    return docs.mapInArrow(run, schema)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """How good the text of each document is, judged from rated documents."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = fit_quality(docs, read_table(spark, root, "labels"))
    score = F.col("quality_score")
    return score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), score.alias("score"),
        (score >= ACCEPT_SCORE).cast("int").alias("predicted"))
