"""Token ids of whole texts for byte-level BPE vocabularies.

The split pattern never lets a token span the place before a space or line
break that stands alone between two words. Texts are cut there, and each
distinct chunk is encoded once per worker: words repeat, so most chunks are one
lookup. Texts with longer runs of blanks take the pattern as a whole.
"""

from __future__ import annotations

import codecs
import functools
import os
from collections.abc import Callable
from itertools import count

import numpy as np
import regex

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LIBRARY_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _plain(chunk: str) -> bool:
    """Whether a chunk is a word, or a line break and a word."""
    word = chunk[1:] if chunk[:1] == "\n" else chunk
    return bool(word) and not word[0].isspace()


class TextEncoder:
    """Encodes texts with ``encode_pieces``, which maps distinct matches of the
    split pattern to their ids as little-endian unsigned 32-bit bytes.

    Remembered chunks are forgotten together once there are ``limit`` of them.
    """

    def __init__(self, encode_pieces: Callable[[list[str]], list[bytes]], limit: int = 1_000_000):
        self.encode_pieces = encode_pieces
        self.pattern = regex.compile(SPLIT_PATTERN)
        self.limit = limit
        self.pieces: dict[str, bytes] = {}
        self.chunks: dict[str, bytes] = {}

    def _split(self, text: str) -> tuple[list[str], list[bytes]]:
        """The pattern's matches in a text, and the ids of each."""
        found = self.pattern.findall(text)
        new = [p for p in set(found) if p not in self.pieces]
        self.pieces.update(zip(new, self.encode_pieces(new)))
        return found, list(map(self.pieces.__getitem__, found))

    def _learn(self, chunks: list[str]) -> None:
        """Remembers the ids of chunks; each is split after a space or a line break."""
        spaced = [c for c in chunks if c[0] != "\n"]
        for group, blank in ((spaced, " "), ([c[1:] for c in chunks if c[0] == "\n"], "\n")):
            if not group:
                continue
            found, ids = self._split(blank + blank.join(group))
            ends = np.fromiter(map(len, ids), np.int64, len(ids)).cumsum()
            first = np.flatnonzero(np.fromiter((p[0] == blank for p in found), bool, len(found)))
            cuts = [0, *ends[first[1:] - 1].tolist(), int(ends[-1])]
            joined = b"".join(ids)
            names = group if blank == " " else ["\n" + c for c in group]
            self.chunks.update(zip(names, [joined[a:b] for a, b in zip(cuts, cuts[1:])]))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text."""
        if len(self.pieces) + len(self.chunks) > self.limit:
            self.pieces, self.chunks = {}, {}
        cut = [t.replace("\n", " \n").split(" ") for t in texts]
        new = {c for c in set().union(*(c[1:] for c in cut)) if c not in self.chunks}
        odd = {c for c in new if not _plain(c)}
        self._learn(list(new - odd))
        out = []
        for text, (head, *rest) in zip(texts, cut):
            if odd and not odd.isdisjoint(rest):
                out.append(b"".join(self._split(text)[1]))
            else:
                out.append(b"".join(self._split(head)[1]) + b"".join(map(self.chunks.__getitem__, rest)))
        return out


class Remembered(dict):
    """What ``make`` gives for each key, made when it is first asked for."""

    def __init__(self, make: Callable[[str], bytes]):
        self.make = make

    def __missing__(self, key: str) -> bytes:
        value = self[key] = self.make(key)
        return value


class PieceEncoder:
    """Encodes texts like :class:`TextEncoder`, with an ``encode_piece`` that gains nothing from many pieces at once."""

    def __init__(self, encode_piece: Callable[[str], bytes], limit: int = 1_000_000):
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.limit = limit
        self.pieces, self.chunks = Remembered(encode_piece), Remembered(self._chunk)

    def _chunk(self, chunk: str) -> bytes:
        """Ids of a chunk with the blank before it; a KeyError if the text must be split as a whole."""
        if chunk.isascii() and chunk.isalpha():
            return self.pieces.make(" " + chunk)
        if not _plain(chunk):
            raise KeyError(chunk)
        found = self.split(chunk if chunk[0] == "\n" else " " + chunk)
        # A word after a space is remembered once, as a chunk.
        return b"".join([self.chunks[p[1:]] if p[0] == " " and p[1:].isalpha() and p.isascii() else self.pieces[p] for p in found])

    def _text(self, text: str) -> bytes:
        head, *rest = text.replace("\n", " \n").split(" ")
        try:
            return b"".join(map(self.pieces.__getitem__, self.split(head))) + b"".join(map(self.chunks.__getitem__, rest))
        except KeyError:
            return b"".join(map(self.pieces.__getitem__, self.split(text)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text."""
        if len(self.pieces) + len(self.chunks) > self.limit:
            self.pieces.clear()
            self.chunks.clear()
        return list(map(self._text, texts))


@functools.lru_cache(maxsize=1)
def library_encoder(path: str) -> PieceEncoder:
    """The worker's encoder for the BPE model of a byte-level ``tokenizers`` file.

    Strings of special tokens in a text count as ordinary text.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    model = tokenizer.model
    id_bytes = [i.to_bytes(4, "little") for i in range(tokenizer.get_vocab_size())]
    # Byte-level files write each byte as one visible character: printable
    # Latin-1 bytes as themselves, the others as the characters from 256 on.
    shown = {b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174}
    hidden = count(256)
    visible = "".join(chr(b) if b in shown else chr(next(hidden)) for b in range(256))

    def encode_piece(piece: str) -> bytes:
        written, _ = codecs.charmap_decode(piece.encode(), "strict", visible)
        return b"".join([id_bytes[t.id] for t in model.tokenize(written)])

    return PieceEncoder(encode_piece)
