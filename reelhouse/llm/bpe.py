"""Byte-level BPE encoding and decoding on padded matrices.

Distinct pieces of text are put into matrices by length, one row each. In every
round each row merges its leftmost pair of least rank; rows without a pair left
leave the matrix. Pair ranks come from an open-addressing hash table that looks
up a whole column of pairs at once.
"""

from __future__ import annotations

import base64
import functools
import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField

from reelhouse.llm.batches import texts, with_columns
from reelhouse.llm.tokens import RANKS_FILE, TextEncoder, tokenizer_file

NO_PAIR = np.iinfo(np.int32).max
LONG_PIECE = 2048
_EMPTY = np.uint64(2**64 - 1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


class PairTable:
    """Hash table from pairs of token ids to the rank of the merged token."""

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray):
        bits = max(4, int(4 * len(rank)).bit_length())
        self.shift = np.uint64(64 - bits)
        self.mask = (1 << bits) - 1
        self.keys = np.full(1 << bits, _EMPTY)
        self.ranks = np.full(1 << bits, NO_PAIR, np.int32)
        keys = self._key(left, right)
        slot = self._slot(keys)
        while len(keys):
            free = self.keys[slot] == _EMPTY
            self.keys[slot[free]] = keys[free]
            placed = self.keys[slot] == keys
            self.ranks[slot[placed]] = rank[placed]
            keys, rank, slot = keys[~placed], rank[~placed], (slot[~placed] + 1) & self.mask

    @staticmethod
    def _key(left, right):
        return (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint32)

    def _slot(self, keys):
        return ((keys * _MIX) >> self.shift).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, ``NO_PAIR`` where the two do not merge."""
        keys = self._key(left, right)
        slot = self._slot(keys)
        found = self.keys[slot]
        out = np.where(found == keys, self.ranks[slot], NO_PAIR)
        todo = np.nonzero((found != keys) & (found != _EMPTY))
        while len(todo[0]):
            slot[todo] = (slot[todo] + 1) & self.mask
            found = self.keys[slot[todo]]
            hit = found == keys[todo]
            at = tuple(t[hit] for t in todo)
            out[at] = self.ranks[slot[at]]
            todo = tuple(t[~hit & (found != _EMPTY)] for t in todo)
        return out


class MatrixBpe:
    """Encoder and decoder for a table of token bytes and ranks, the rank being the id."""

    def __init__(self, ranks: dict[bytes, int]):
        self.bytes_of = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.bytes_of[rank] = token
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [(ranks[t[:i]], ranks[t[i:]], r) for t, r in ranks.items() for i in range(1, len(t))
                 if t[:i] in ranks and t[i:] in ranks]
        self.pairs = PairTable(*np.array(pairs or [(0, 0, NO_PAIR)], np.int64).T)

    @classmethod
    def from_file(cls, path: str) -> MatrixBpe:
        """From lines of a base64 token and its rank."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)})

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece as little-endian unsigned 32-bit integers."""
        data = [p.encode() for p in pieces]
        out = [b""] * len(data)
        buckets: dict[int, list[int]] = {}
        for i, d in enumerate(data):
            if len(d) > LONG_PIECE:
                out[i] = self._encode_long(d)
            elif d:
                buckets.setdefault((len(d) + 3) // 4 * 4, []).append(i)
        for width, rows in buckets.items():
            step = max(1, 4_000_000 // width)
            for start in range(0, len(rows), step):
                self._encode_rows(data, np.array(rows[start:start + step]), width, out)
        return out

    def _encode_rows(self, data: list[bytes], rows: np.ndarray, width: int, out: list[bytes]) -> None:
        joined = np.frombuffer(b"".join(data[i].ljust(width, b"\0") for i in rows), np.uint8)
        sizes = np.array([len(data[i]) for i in rows])
        ids = np.where(np.arange(width) < sizes[:, None], self.byte_ids[joined.reshape(-1, width)], -1)
        ranks = self.pairs.find(ids[:, :-1], ids[:, 1:])
        while len(rows):
            at = ranks.argmin(1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            least = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), NO_PAIR)
            done = least == NO_PAIR
            if done.any():
                ended = ids[done]
                flat = ended[ended >= 0].astype("<u4").tobytes()
                ends = (4 * (ended >= 0).sum(1).cumsum()).tolist()
                for row, a, b in zip(rows[done].tolist(), [0, *ends], ends):
                    out[row] = flat[a:b]
                rows, ids, ranks, at, least = (x[~done] for x in (rows, ids, ranks, at, least))
                if not len(rows):
                    return
            n, length = ids.shape
            row = np.arange(n)
            ids[row, at] = least
            ids = ids[np.arange(length) != at[:, None] + 1].reshape(n, length - 1)
            ranks = ranks[np.arange(length - 1) != at[:, None]].reshape(n, length - 2)
            for pair in (at - 1, at):  # only the merged token's neighbours form new pairs
                ok = np.flatnonzero((pair >= 0) & (pair < length - 2))
                ranks[ok, pair[ok]] = self.pairs.find(ids[ok, pair[ok]], ids[ok, pair[ok] + 1])

    def _encode_long(self, data: bytes) -> bytes:
        """One very long piece, by the same merges with a queue of pairs."""
        ids = self.byte_ids[np.frombuffer(data, np.uint8)]
        ranks = self.pairs.find(ids[:-1], ids[1:])
        queue = [(int(ranks[i]), int(i)) for i in np.flatnonzero(ranks != NO_PAIR)]
        heapq.heapify(queue)
        ids = ids.tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))

        def rank(i: int) -> int:
            j = after[i]
            return int(self.pairs.find(np.array([ids[i]]), np.array([ids[j]]))[0]) if j < len(ids) else NO_PAIR

        current = dict((i, r) for r, i in queue)
        while queue:
            least, i = heapq.heappop(queue)
            if current.get(i) != least:
                continue
            gone = after[i]
            ids[i], ids[gone], after[i] = least, -1, after[gone]
            current.pop(gone, None)
            if after[i] < len(ids):
                before[after[i]] = i
            for j in (before[i], i):
                if j >= 0:
                    current[j] = rank(j)
                    if current[j] != NO_PAIR:
                        heapq.heappush(queue, (current[j], j))
        return np.array([i for i in ids if i >= 0], "<u4").tobytes()

    def decode(self, ids: bytes) -> bytes:
        """Bytes of the tokens."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@functools.lru_cache(maxsize=1)
def ranks_encoder(path: str) -> tuple[MatrixBpe, TextEncoder]:
    """The worker's tables and encoder for a file of ranks."""
    bpe = MatrixBpe.from_file(path)
    return bpe, TextEncoder(bpe.encode_pieces)


def encode(df: DataFrame, ranks_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``df`` with the token ids of each text, as little-endian unsigned 32-bit bytes.

    A null text counts as empty and gets no ids. An existing column ``ids`` is replaced.
    """
    def make():
        encoder = ranks_encoder(ranks_path)[1]
        return lambda part: [pa.array(encoder.encode(texts(part, text)), pa.binary())]

    return with_columns(df, [StructField(ids, BinaryType())], make)


def decode(df: DataFrame, ranks_path: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``df`` with the bytes that the ids stand for; null ids decode to no bytes."""
    def make():
        bpe = ranks_encoder(ranks_path)[0]
        return lambda part: [pa.array([bpe.decode(i or b"") for i in part.column(ids).to_pylist()], pa.binary())]

    return with_columns(df, [StructField(decoded, BinaryType())], make)


def token_digest_job(spark: SparkSession, root: str, ranks_path: str | None = None) -> DataFrame:
    """Per document: token count and SHA-256 of its ids and of the bytes decoded from them."""
    path = ranks_path or tokenizer_file(RANKS_FILE)
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    encoded = encode(docs, path).select("doc_id", "ids")
    return decode(encoded, path).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
