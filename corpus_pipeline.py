"""Turns a table of raw documents into packed training sequences.

Stages, in order: reject badly written documents, drop lines that recur across the corpus, keep
one document of each group of near copies, remove documents that contain benchmark items, pack
the tokens of what is left, and join them into sequences.  Each stage takes ``(spark, docs,
root)``, where ``root`` holds the tables ``labels`` and ``benchmark``, and returns a DataFrame; all
but the last two return the columns of ``documents``.  A document without an id takes part in every stage but can't be
named by one, so the near-copy and benchmark stages keep it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsift.llm.compression_quality import ACCEPT_SCORE, fit_quality, score_quality
from formsift.llm.contamination import contained_items
from formsift.llm.near_duplicates import duplicate_groups
from formsift.llm.packing import TOKENIZER, arrange_pieces, cut_documents, joined_pieces
from formsift.llm.recurring_lines import drop_recurring_lines
from formsift.llm.texts import read_table, stored
from formsift.llm.tokens import tokenizer_path


_ASIDE = "__given"  # holds a column of the documents that is named like a stage's result


def reject_bad_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents that the compression classifier accepts."""
    model = fit_quality(docs, read_table(spark, root, "labels"))
    scored = score_quality(docs.withColumnRenamed("quality_score", _ASIDE), model)
    return scored.where(F.col("quality_score") >= ACCEPT_SCORE).drop("quality_score").withColumnRenamed(
        _ASIDE, "quality_score").select(docs.columns)


def remove_recurring_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep every document, without the lines that recur across the corpus."""
    cleaned = drop_recurring_lines(docs.withColumnRenamed("lines_dropped", _ASIDE))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(F.col("lines_dropped") > 0, F.length("text"))
                                     .otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return cleaned.drop("lines_dropped").withColumnRenamed(_ASIDE, "lines_dropped").select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, once."""
    copies = stored(duplicate_groups(docs).where("component_id != doc_id").select("doc_id").distinct(),
                    "near-copies")
    kept = docs.join(copies, "doc_id", "left_anti").withColumn("__text", F.xxhash64("text"))
    return kept.dropDuplicates(["doc_id", "__text"]).select(docs.columns)


def remove_benchmark_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents that contain no benchmark item."""
    found = contained_items(docs, read_table(spark, root, "benchmark"))
    return docs.join(stored(found.select("doc_id").distinct(), "contaminated"), "doc_id",
                     "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of each piece of each document, and where it lies in the training sequences."""
    return arrange_pieces(cut_documents(docs, tokenizer_path(TOKENIZER)), with_ids=True).drop("piece_id")


def join_sequences(spark: SparkSession, pieces: DataFrame, root: str) -> DataFrame:
    """The training sequences: ``sequence_id, n_tokens, ids`` (little-endian unsigned 32-bit) and
    ``pieces``, which tells the document and place of each piece in the order of the sequence."""
    return joined_pieces(pieces, F.sort_array(F.collect_list(
        F.struct("offset", "length", "doc_id", "start"))).alias("pieces"))


STAGES = [
    ("quality", reject_bad_quality),
    ("recurring lines", remove_recurring_lines),
    ("near copies", keep_one_of_near_copies),
    ("benchmark items", remove_benchmark_documents),
    ("packing", pack_sequences),
    ("sequences", join_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
