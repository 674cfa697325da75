"""Token ids of whole texts, quickly.

A blank between two other characters always starts a new token of a
byte-level BPE vocabulary. Text is cut at such blanks and the ids of each
piece are remembered, since most pieces occur again and again.
"""

from __future__ import annotations

import os
import re
from array import array
from base64 import b64decode

import tiktoken

#: How the vocabulary splits text before merging bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Pieces remembered by a worker; then it starts anew.
REMEMBERED = 1_000_000
#: Bytes of an id.
WIDTH = 4


def tokenizer_folder() -> str:
    """The folder that TOKENIZER_DIR names."""
    return os.environ["TOKENIZER_DIR"]


class Encoder(dict):
    """Maps pieces of text to their ids, as little-endian unsigned 32-bit numbers."""

    def __init__(self, rank_file: str):
        super().__init__()
        with open(rank_file, "rb") as lines:
            ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        core = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})._core_bpe
        self.whole, self.word = core.encode_ordinary, core.encode_single_piece

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        if piece[1:].isalpha() and piece[0] == " ":
            ids = self.word(piece.encode())
        elif piece == " " or piece[1:2].isspace() or piece[-1:].isspace():
            raise _UnsafeCut
        else:
            ids = self.whole(piece)
        found = self[piece] = _bytes(ids)
        return found

    def encode(self, text: str) -> bytes:
        """The ids of ``text``, four bytes each."""
        try:
            return b"".join(map(self.__getitem__, text.replace(" ", "\0 ").split("\0"))) if "\0" not in text else self._slowly(text)
        except _UnsafeCut:
            return self._slowly(text)

    def _slowly(self, text: str) -> bytes:
        return b"".join(_bytes(self.whole(piece)) for piece in re.split(r"(?<=\S)(?= \S)", text))


class _UnsafeCut(Exception):
    """A blank stands next to other white space, which may form one token with it."""


def _bytes(ids: list[int]) -> bytes:
    found = array("I", ids)
    if found.itemsize != WIDTH:
        raise RuntimeError("unsigned int has no 32 bits here")
    return found.tobytes()
