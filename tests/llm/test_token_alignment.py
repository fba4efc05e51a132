"""Alignment of two tokenizers against a plain one, and the hash that holds the counts."""

from __future__ import annotations

from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from formsift.llm.byte_vocabulary import ByteEncoder, byte_tokens, piece_tokens
from formsift.llm.pair_index import PairIndex
from formsift.llm.token_alignment import BYTE_TOKENIZER, PIECE_TOKENIZER, align_tokens, linked_pairs
from formsift.llm.tokens import tokenizer_path

TEXTS = [None, "", " ", "a", "Hello, world! It's 12345 o'clock.", "naïve café – Ünïcödé 漢字 ሀሁ 🙂🙂", "  two  spaces ",
         "tab\tand\r\n new\n\n  lines \n", "a▁b", "<|endoftext|> and <s> stay text", "z" * 100_000, "aa" * 3001 + " b",
         "Hello, world! It's 12345 o'clock.", "　wide\xa0 space", "x ", "end.\r more"]


def _plain(texts: list, paths: tuple[str, str]) -> tuple[list, Counter]:
    """Whole texts, each encoded at once."""
    a_side = Tokenizer.from_file(paths[0])
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    a_bytes, b_bytes = byte_tokens(paths[0]), piece_tokens(b_side)
    found, docs = [], Counter()
    for text in texts:
        raw = f" {text}".encode()
        a = a_side.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        if not text or b"".join(a_bytes[i] for i in a) != raw or b"".join(b_bytes[i] for i in b) != raw:
            found.append(None)
            continue
        a_end, b_end = np.cumsum([len(a_bytes[i]) for i in a]), np.cumsum([len(b_bytes[i]) for i in b])
        groups, start = [], 0
        for end in sorted(set(a_end.tolist()) & set(b_end.tolist())):
            groups.append(([i for i, e in zip(a, a_end) if start < e <= end],
                           [i for i, e in zip(b, b_end) if start < e <= end]))
            start = end
        links = Counter((i, j) for g in groups for i in g[0] for j in g[1])
        found.append((len(a), len(b), groups, links))
        docs.update(links.keys())
    return found, docs


def test_alignment_matches_whole_texts(spark):
    paths = tokenizer_path(BYTE_TOKENIZER), tokenizer_path(PIECE_TOKENIZER)
    texts = [t for t in TEXTS if not t or len(t) < 5000]
    found, docs = _plain(texts, paths)
    best = Counter()
    for (i, _), n in docs.items():
        best[i] = max(best[i], n)
    rows = spark.createDataFrame([(k, t, 7) for k, t in enumerate(texts)], "id long, text string, n_a int")
    for size in (1_000_000, 20):  # in one slice and in several
        got = align_tokens(rows.repartition(3), paths, slice_pairs=size).collect()
        assert len(got) == len(texts)
        for row in got:
            want = found[row.id]
            if want is None:
                assert (row.n_a, row.n_b, row.n_groups, row.n_links, row.n_best, row.count_sum, row.groups) == (
                    0, 0, 0, 0, 0, 0, "")
                continue
            n_a, n_b, groups, links = want
            assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (n_a, n_b, len(groups), sum(links.values()))
            assert row.groups == ";".join(
                ",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
            assert row.count_sum == sum(n * docs[p] for p, n in links.items())
            assert row.n_best == sum(n for p, n in links.items() if docs[p] == best[p[0]])


def test_very_long_words_and_empty_tables(spark):
    paths = tokenizer_path(BYTE_TOKENIZER), tokenizer_path(PIECE_TOKENIZER)
    docs = spark.createDataFrame([(t,) for t in TEXTS], "text string")
    assert align_tokens(docs, paths).where("n_links < n_groups").count() == 0
    assert align_tokens(docs.limit(0), paths).count() == 0 and linked_pairs(docs.limit(0), paths).count() == 0


def test_quicker_encoder_gives_the_same_ids():
    encoder = ByteEncoder(tokenizer_path(BYTE_TOKENIZER))
    assert encoder.quick is not None
    for text in TEXTS:
        if text and len(text) < 5000:
            assert encoder.encode(text) == encoder.encode_slowly(text)


def test_pair_index_is_minimal_and_knows_its_keys():
    keys = np.unique(np.random.default_rng(3).integers(0, 2**40, 30_000))
    index = PairIndex(keys)
    assert sorted(index.find(keys).tolist()) == [*range(len(keys))]
    outside = np.setdiff1d(np.arange(5_000), keys)
    assert (index.find(outside) == -1).all()
    assert PairIndex(np.empty(0, np.int64)).find(outside[:3]).tolist() == [-1, -1, -1]
