"""The bytes behind the tokens of byte-level and piece vocabularies, and a quicker encoder.

Byte-level tokenizer files spell each byte as one printable character.  Their merges stand in
the order of the ids, so the ids can serve as ranks for an encoder that needs nothing else and
gives the same ids in a quarter of the time.  It is used for texts of common characters without
very long words; the tokenizer itself encodes the rest.

Files that mark the ends of words instead of their starts serve the same way once each word is
followed by ``WORD_END``: the marked letters have the lowest ranks, so they are joined first.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import cache

import sentencepiece
import tiktoken
from tokenizers import Tokenizer

LONGEST_WORD = 400  # in characters; the quicker encoder takes quadratic time in this length
_LAST_COMMON = "ɏ"  # all versions of Unicode sort the characters up to this one alike
# The split pattern that byte-level files mean by their setting "use_regex".
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

WORD_END = "\0"  # no text with this character gets to the quicker encoder
# How files that mark the ends of words clean and split a text.
_CLEANING = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def byte_letters() -> dict[str, int]:
    """The character that stands for each byte: printable ones for themselves, the others in
    order from U+0100."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@cache
def byte_tokens(path: str) -> tuple[bytes, ...]:
    """The bytes of every token of a byte-level file, by id; empty for special tokens."""
    letters = byte_letters()
    vocab = Tokenizer.from_file(path).get_vocab(with_added_tokens=False)
    out = [b""] * (max(vocab.values()) + 1)
    for token, i in vocab.items():
        out[i] = bytes(map(letters.__getitem__, token))
    return tuple(out)


def piece_tokens(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes of every piece, by id: U+2581 is a space, <0xHH> a byte."""
    out = []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        out.append(bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode())
    return out


class ByteEncoder:
    """Encodes texts by a byte-level file; strings of special tokens are ordinary text."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.quick = quick_encoding(path)

    def encode(self, text: str) -> list[int]:
        """The ids of a text; the caller keeps very long words away from common texts."""
        if self.quick is not None and (text.isascii() or max(text) <= _LAST_COMMON):
            return self.quick.encode_ordinary(text)
        return self.encode_slowly(text)

    def encode_slowly(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def quick_encoding(path: str) -> tiktoken.Encoding | None:
    """The quicker encoder, where a file holds nothing that it doesn't know."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, before = spec["model"], spec["pre_tokenizer"] or {}
    merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model.get("merges", [])]
    plain = (model["type"] == "BPE" and spec["normalizer"] is None and not model.get("end_of_word_suffix")
             and before.get("type") == "ByteLevel" and before.get("use_regex")
             and not before.get("add_prefix_space") and not model.get("ignore_merges")
             and not model.get("dropout") and [model["vocab"][m] for m in merged] == [*range(256, 256 + len(merged))])
    if not plain:
        return None
    ranks = {token: i for i, token in enumerate(byte_tokens(path))}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def _is_byte_level(spec: dict) -> bool:
    return spec["type"] == "ByteLevel" and not spec.get("add_prefix_space") and not spec.get("use_regex")


def quick_word_encoding(path: str) -> tiktoken.Encoding | None:
    """The quicker encoder of a file that marks the ends of words, for words that are each followed by
    ``WORD_END``; nothing where the file holds what it doesn't know."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, suffix = spec["model"], spec["model"].get("end_of_word_suffix")
    steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
    if (model["type"] != "BPE" or not suffix or model.get("continuing_subword_prefix") or model.get("dropout")
            or model.get("ignore_merges") or (spec["normalizer"] or {}).get("normalizers") != _CLEANING
            or len(steps) != 2 or not _is_byte_level(steps[1]) or steps[0] != {
                "type": "Split", "pattern": {"Regex": _WORDS}, "behavior": "Removed", "invert": True}):
        return None
    letters, vocab = byte_letters(), model["vocab"]
    merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model["merges"]]
    known = [*letters, *(c + suffix for c in letters), *merged]
    first = 2 * len(letters)
    if ([vocab.get(m) for m in merged] != [*range(first, first + len(merged))]
            or {vocab.get(k) for k in known[:first]} != {*range(first)}):
        return None
    ranks = {}
    for token in known:
        ends = token.endswith(suffix) and token != suffix
        raw = bytes(map(letters.__getitem__, token.removesuffix(suffix) if ends else token))
        ranks[raw + WORD_END.encode() * ends] = vocab[token]
    if len(ranks) != len(known):
        return None
    return tiktoken.Encoding("words", pat_str=f"[^{WORD_END}]+{WORD_END}", mergeable_ranks=ranks, special_tokens={})


@cache
def common_words() -> tuple[re.Pattern, re.Pattern]:
    """What a text may consist of to be split here, and its words and line feeds in lower case."""
    common = [chr(i) for i in range(1, ord(_LAST_COMMON) + 1)]
    kinds = {c: unicodedata.category(c)[0] for c in common}
    letters, numbers = (re.escape("".join(c for c in common if kinds[c] == kind)) for kind in "LN")
    alike = re.escape("".join(c for c in common if len(c.lower()) == 1 and c.lower() <= _LAST_COMMON))
    return (re.compile(f"[{alike}]{{1,{LONGEST_WORD}}}"),
            re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{letters}]+|[{numbers}]|\n|[^\s{letters}{numbers}]+"))
