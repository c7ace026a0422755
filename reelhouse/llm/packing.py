"""Harmonic packing of documents into fixed-length training sequences.

A piece of length n belongs to class k when k such pieces, but not k + 1, fit a
sequence, and k pieces of class k always make one sequence. Every worker fills
its own sequences, so nothing is shuffled. Documents may be cut: a remainder
that would leave a gap in its class gives up a share that fills a lower class
exactly. What is left in open sequences at the end is joined and cut into
sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from reelhouse.llm.batches import slices, texts
from reelhouse.llm.tokens import LIBRARY_FILE, library_encoder, tokenizer_file

END_ID = 0


def cut_lengths(length: int, capacity: int, slack: float) -> Iterator[int]:
    """Lengths of the pieces that a document of ``length`` tokens is cut into."""
    while length > 0:
        k = capacity // length
        if k == 0:
            piece = capacity
        elif capacity // k - length <= slack * length:
            piece = length
        else:
            piece = capacity // (k + 1)
        yield piece
        length -= piece


class HarmonicPacker:
    """Open sequences of one worker. Pieces are (document, start, ids, document's tokens)."""

    def __init__(self, capacity: int, slack: float):
        self.capacity, self.slack = capacity, slack
        self.open: dict[int, list[tuple]] = defaultdict(list)

    def add(self, doc, ids: bytes) -> Iterator[list[tuple]]:
        """Takes a document and yields the sequences that it completes."""
        start, total = 0, len(ids) // 4
        for n in cut_lengths(total, self.capacity, self.slack):
            k = self.capacity // n
            self.open[k].append((doc, start, ids[4 * start:4 * (start + n)], total))
            start += n
            if len(self.open[k]) == k:
                yield self.open.pop(k)

    def close(self) -> Iterator[list[tuple]]:
        """The pieces of open sequences, cut anew into sequences without padding."""
        rest = [p for k in sorted(self.open) for p in self.open[k]]
        left = sum(len(p[2]) // 4 for p in rest)
        sizes = [self.capacity] * (left // self.capacity)
        left %= self.capacity
        sizes += [1 << b for b in reversed(range(left.bit_length())) if left >> b & 1]
        rest.reverse()
        for size in sizes:
            sequence = []
            while size:
                doc, start, ids, total = rest.pop()
                n = min(size, len(ids) // 4)
                sequence.append((doc, start, ids[:4 * n], total))
                if 4 * n < len(ids):
                    rest.append((doc, start + n, ids[4 * n:], total))
                size -= n
            yield sequence
        self.open.clear()


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, slack: float = 1 / 64,
         doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of all documents with their places in sequences of at most ``capacity`` tokens.

    Each document's ids end with id 0; a null text has only that id. Returns
    one row per piece: the document's id, ``start`` (its ids before the piece),
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` within the sequence. A sequence shorter than ``capacity`` is
    padded to it unless its length is a power of two. Rows of a repeated
    document id are packed as documents of their own. ``slack`` is the largest
    gap, as a share of a piece, that is left rather than cut away. Other columns
    are dropped.
    """
    id_field = docs.schema[doc_id]
    schema = StructType([StructField("doc_id", id_field.dataType)] + [
        StructField("start", LongType()), StructField("ids", BinaryType()), StructField("doc_tokens", LongType()),
        StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def run(batches):
        encoder, packer = library_encoder(tokenizer_path), HarmonicPacker(capacity, slack)
        end = END_ID.to_bytes(4, "little")
        next_id = TaskContext.get().partitionId() << 40
        id_type = None

        def rows(sequences):
            nonlocal next_id
            out = []
            for sequence in sequences:
                offset = 0
                for doc, start, ids, total in sequence:
                    out.append((doc, start, ids, total, next_id, offset))
                    offset += len(ids) // 4
                next_id += 1
            columns = list(zip(*out)) or [()] * 6
            types = [id_type, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=schema.names)

        for part in slices(batches):
            id_type = part.column(0).type
            encoded = zip(part.column(0).to_pylist(), encoder.encode(texts(part, "text")))
            yield rows(s for doc, ids in encoded for s in packer.add(doc, ids + end))
        if id_type is not None:
            yield rows(packer.close())

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, schema)


def packed_pieces_job(spark: SparkSession, root: str, tokenizer_path: str | None = None) -> DataFrame:
    """Every piece of every document with its length, checksum and place."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return piece_digest(pack(docs, tokenizer_path or tokenizer_file(LIBRARY_FILE)))


def piece_digest(pieces: DataFrame) -> DataFrame:
    """Packed pieces with the length and CRC-32 of their ids in place of the ids."""
    return pieces.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
