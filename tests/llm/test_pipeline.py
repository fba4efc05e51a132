"""The corpus pipeline on a few odd rows, from documents to sequences."""

from __future__ import annotations

import os

import corpus_pipeline
from formsift.llm.packing import TOKENIZER
from formsift.llm.tokens import encoder, tokenizer_path


def test_all_stages_keep_columns_named_like_their_results(spark, data_dir, scratch):
    source = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{source}/documents.parquet")
    odd = spark.createDataFrame([(10**6, None), (10**6 + 1, ""), (10**6 + 2, "  \n ")], "doc_id long, text string")
    docs = docs.unionByName(docs.limit(3)).unionByName(odd, allowMissingColumns=True).selectExpr(
        "*", "'mine' AS quality_score", "'mine' AS lines_dropped")
    for name, stage in corpus_pipeline.STAGES[:2]:
        after = stage(spark, docs, source)
        assert after.columns == docs.columns and 0 < after.count() <= docs.count(), name
        assert after.where("quality_score != 'mine' OR lines_dropped != 'mine'").count() == 0
        after.write.parquet(f"{scratch}/{len(name)}")
        docs = spark.read.parquet(f"{scratch}/{len(name)}")
    pieces = corpus_pipeline.pack_sequences(spark, docs, source)
    assert pieces.count() >= docs.count() and {"doc_id", "sequence_id", "offset"} <= set(pieces.columns)


def test_sequences_hold_every_token_of_every_document(spark):
    texts = {i: f"word {i} " * (i * 40) for i in range(40)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    stages = dict(corpus_pipeline.STAGES)
    rows = stages["sequences"](spark, stages["packing"](spark, docs, ""), "").collect()
    found = {}
    for r in rows:
        assert len(r["ids"]) == 4 * r["n_tokens"] <= 4 * 1024
        for p in r["pieces"]:
            found[p["doc_id"], p["start"]] = bytes(r["ids"][4 * p["offset"]:4 * (p["offset"] + p["length"])])
    path = tokenizer_path(TOKENIZER)
    for doc_id, ids in zip(texts, encoder(path).encode(list(texts.values()))):
        assert b"".join(found[k] for k in sorted(found) if k[0] == doc_id) == ids + bytes(4)
