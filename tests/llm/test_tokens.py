"""Token ids, packed sequences and token files: exact round trips."""

from __future__ import annotations

import json
import random

import numpy as np
import pytest

from formsift.llm import packing, token_files
from formsift.llm.tokens import PieceEncoder, tokenizer_path

TEXTS = ["", None, "Hello  world\n\n it's 12345 o'clock!", "a" * 3000, "naïve Σας  \t end ", "\x00 odd \x1c",
         "<|endoftext|>", *(f"word{i} and more " * (i * 7 % 400) for i in range(60))]


@pytest.mark.parametrize("name", [packing.TOKENIZER, token_files.TOKENIZER])
def test_pieces_give_the_ids_of_whole_texts(name):
    own = PieceEncoder(tokenizer_path(name))
    whole = [own._ids(t).tobytes() if t else b"" for t in TEXTS]
    assert own.encode(TEXTS) == whole == own.encode(TEXTS)


def test_new_words_of_common_letters_need_no_tokenizer(monkeypatch):
    own = PieceEncoder(tokenizer_path(token_files.TOKENIZER))
    # Made-up words, numbers and signs.
    signs = random.Random(5).choices("aeinrstéßÄØ'sdl019.,;#-  \n\t\xa0²", k=20_000)
    texts = ["".join(signs[i:i + 50]) for i in range(0, len(signs), 50)]
    whole = [own._ids(t).tobytes() for t in texts]
    monkeypatch.setattr(own, "_ids", None)
    assert own.encode(texts) == whole


def test_tokens_with_word_ends_are_what_their_letters_merge_to():
    """Only then may the quicker encoder take a known word at once and merge by the joined letters."""
    with open(tokenizer_path(token_files.TOKENIZER), encoding="utf-8") as file:
        model = json.load(file)["model"]
    ranks, end = {tuple(m): i for i, m in enumerate(model["merges"])}, model["end_of_word_suffix"]
    for token in model["vocab"]:
        ends = token.endswith(end) and token != end
        parts = [*token.removesuffix(end)] if ends else [*token]
        parts[-1] += end * ends
        while len(parts) > 1:
            rank, i = min((ranks.get(pair, len(ranks)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            assert rank < len(ranks), token
            parts[i:i + 2] = [parts[i] + parts[i + 1]]


def test_blocks_round_trip():
    rng = np.random.default_rng(1)
    for n in (0, 1, 127, 128, 129, 1000):
        ids = np.where(rng.random(n) < 0.05, rng.integers(0, 2**32, n), rng.integers(0, 50, n)).astype(np.uint32)
        data, starts = token_files.encode_blocks(ids)
        assert (token_files.decode_blocks(data, starts) == ids).all()


def test_token_files_and_packing_keep_every_id(spark, scratch):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    path = tokenizer_path(packing.TOKENIZER)
    whole = {i: ids + b"\0\0\0\0" for i, ids in enumerate(PieceEncoder(path).encode(TEXTS))}
    token_files.write_token_files(docs, scratch + "/files", path, end_id=0)
    assert {r["doc_id"]: bytes(r["ids"]) for r in token_files.read_token_files(
        spark, scratch + "/files").collect()} == whole

    pieces = packing.cut_documents(docs, path)
    layout = packing.arrange_pieces(pieces)
    packed = {r["sequence_id"]: bytes(r["ids"]) for r in packing.sequences(pieces, layout).collect()}
    assert max(map(len, packed.values())) <= 4 * packing.SEQUENCE_TOKENS
    back: dict[int, bytes] = {}
    for r in sorted(layout.collect(), key=lambda r: (r["doc_id"], r["start"])):
        at = 4 * r["offset"]
        back[r["doc_id"]] = back.get(r["doc_id"], b"") + packed[r["sequence_id"]][at:at + 4 * r["length"]]
    assert back == whole
    assert len(packed) <= 1.1 * sum(map(len, whole.values())) / 4096 + 2
