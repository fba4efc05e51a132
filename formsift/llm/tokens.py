"""Exact token ids of long texts, encoded piece by piece.

Byte-pair tokenizers never merge across white space, so a text's ids are those of its pieces
(white space and the word behind it), and most pieces of a corpus are repeats.  Each worker
keeps the ids of pieces it has met, up to ``HELD_PIECES``, and calls the tokenizer only for
new ones, or for common characters a quicker encoder of the same vocabulary.  Texts with control
characters that tokenizers and Python disagree on are encoded as a whole.
"""

from __future__ import annotations

import os
import re

import numpy as np
from tokenizers import Tokenizer

from formsift.llm.byte_vocabulary import (LONGEST_WORD, WORD_END, byte_tokens, common_words, quick_encoding,
                                          quick_word_encoding)

HELD_PIECES = 500_000
LONGEST_PIECE = 64
CHUNK_CHARS = 1_000_000
_PIECE = re.compile(r"\s*\S+|\s+")
_UNSURE = re.compile("[\x00\x1c-\x1f\x85\u180e\ufeff]")
_MARK = " \x00"  # parts the pieces that are encoded together; texts with \x00 never get there
_encoders: dict[str, PieceEncoder] = {}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class PieceEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.mark = self._ids(_MARK)
        self.quick = quick_encoding(path)
        if self.quick is not None:
            self.lengths = np.fromiter(map(len, byte_tokens(path)), np.int64)
        self.quick_words = quick_word_encoding(path)
        self.held: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        found = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(found[0].ids, dtype="<u4")

    def _encode_pieces(self, pieces: list[str]) -> dict[str, bytes]:
        """Ids of distinct pieces; those that start with white space share one call."""
        if self.quick_words is not None:
            common = common_words()[0].fullmatch
            out = self._encode_words([p for p in pieces if common(p)])
        else:
            out = {p: self._ids(p).tobytes() for p in pieces if not p[0].isspace() or p.isspace()}
        if self.quick is not None:
            out |= self._encode_quickly([p for p in pieces if p.isascii() and len(p) <= LONGEST_WORD and p not in out])
        spaced = [p for p in pieces if p not in out]
        if not spaced:
            return out
        before = "" if self.quick_words is None else " "
        ids = self._ids("".join(f"{before}{p}{_MARK}" for p in spaced))
        ends = np.flatnonzero(ids == self.mark[-1]) + 1
        raw, at, tail = ids.tobytes(), 0, 4 * len(self.mark)
        for piece, end in zip(spaced, (4 * ends).tolist(), strict=True):
            out[piece] = raw[at:end - tail]
            at = end
        return out

    def _encode_quickly(self, pieces: list[str]) -> dict[str, bytes]:
        """Ids of pieces that start with white space.  No token reaches into the next piece, so
        the bytes of the tokens tell where each piece ends."""
        ids = np.array(self.quick.encode_ordinary("".join(pieces)), dtype="<u4")
        ends = np.searchsorted(np.cumsum(self.lengths[ids]), np.cumsum([len(p) for p in pieces])) + 1
        raw, at, out = ids.tobytes(), 0, {}
        for piece, end in zip(pieces, (4 * ends).tolist()):
            out[piece] = raw[at:end]
            at = end
        return out

    def _encode_words(self, pieces: list[str]) -> dict[str, bytes]:
        """Ids of pieces without white space, by a vocabulary that marks the ends of words.  Line feeds
        part the pieces."""
        words = common_words()[1].findall("\n".join([*pieces, ""]).lower())
        ids = np.array(self.quick_words.encode_ordinary(WORD_END.join([*words, ""])), dtype="<u4")
        line_feed, = self.quick_words.encode_ordinary("\n" + WORD_END)
        raw, at, out = ids.tobytes(), 0, {}
        for piece, end in zip(pieces, (4 * np.flatnonzero(ids == line_feed)).tolist(), strict=True):
            out[piece] = raw[at:end]
            at = end + 4
        return out

    def _encode_chunk(self, texts: list[str]) -> list[bytes]:
        # A vocabulary that marks the ends of words has no ids for white space.
        split = [_PIECE.findall(t) if self.quick_words is None else t.split() for t in texts]
        used = set().union(*split)
        held = self.held
        held.update(self._encode_pieces([*used.difference(held)]))
        out = [b"".join(map(held.__getitem__, pieces)) for pieces in split]
        if len(held) > HELD_PIECES:  # what this chunk used is what the next will use most
            self.held = {p: held[p] for p in used if len(p) <= LONGEST_PIECE}
        return out

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; null counts as empty."""
        out: list[bytes] = [b""] * len(texts)
        chunk: list[int] = []
        size = 0
        for i, text in enumerate(texts):
            if not text:
                continue
            if _UNSURE.search(text):
                out[i] = self._ids(text).tobytes()
                continue
            chunk.append(i)
            size += len(text)
            if size >= CHUNK_CHARS:
                for k, ids in zip(chunk, self._encode_chunk([texts[k] for k in chunk])):
                    out[k] = ids
                chunk, size = [], 0
        for k, ids in zip(chunk, self._encode_chunk([texts[k] for k in chunk]) if chunk else []):
            out[k] = ids
        return out


def encoder(path: str) -> PieceEncoder:
    """This process's encoder for a tokenizer file; tasks of one worker share it."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    if path not in _encoders:
        _encoders[path] = PieceEncoder(path)
    return _encoders[path]
