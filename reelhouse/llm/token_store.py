"""Token ids in files with direct access to every token.

Ids are stored as directly addressable codes. An id's low eight bits stand in
the first level; if more bits are set, its continuation bit is 1 and the next
eight stand in the next level, at the place that equals the number of
continuation bits before it. A directory of those counts, one for every 512
bits, finds that place without decoding what stands before. Frequent tokens have
small ids in most vocabularies and take one byte.

A file holds whole documents in ascending order of their ids:
``DACTOK01``, the length of the header (unsigned 32-bit), the header (JSON with
the place of each array), then the arrays.
"""

from __future__ import annotations

import json
import zlib

import numpy as np
import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.batches import slices, texts
from reelhouse.llm.tokens import LIBRARY_FILE, library_encoder, tokenizer_file
from reelhouse.session import new_run_dir

MAGIC = b"DACTOK01"
RANK_BITS = 512
END_ID = 0


def file_bytes(doc_ids: list, ends: np.ndarray, ids: np.ndarray) -> bytes:
    """A whole file: documents, the number of ids up to the end of each, and all ids."""
    arrays, rest = {"ends": ends.astype("<u8")}, ids.astype("<u4")
    level = 0
    while len(rest) or not level:
        more = rest > 255
        ones = np.add.reduceat(more, np.arange(0, len(more), RANK_BITS)) if len(more) else np.zeros(0, int)
        arrays[f"values{level}"] = rest.astype(np.uint8)
        arrays[f"more{level}"] = np.packbits(more, bitorder="little")
        arrays[f"ranks{level}"] = np.concatenate([[0], np.cumsum(ones)]).astype("<u8")
        rest = rest[more] >> 8
        level += 1
    header, body, at = {"levels": level, "doc_ids": doc_ids, "arrays": {}}, [], 0
    for name, a in arrays.items():
        header["arrays"][name] = [at, len(a), a.dtype.str]
        body.append(a.tobytes())
        at += len(body[-1])
    head = json.dumps(header).encode()
    return b"".join([MAGIC, len(head).to_bytes(4, "little"), head, *body])


class TokenFile:
    """Reads tokens of a file's bytes (or a memory map of them) by position."""

    def __init__(self, data):
        if bytes(data[:8]) != MAGIC:
            raise ValueError("not a token file")
        start = 12 + int.from_bytes(data[8:12], "little")
        header = json.loads(bytes(data[12:start]))
        self.levels, self.doc_ids = header["levels"], header["doc_ids"]
        self.arrays = {name: np.frombuffer(data, kind, n, start + at)
                       for name, (at, n, kind) in header["arrays"].items()}
        self.ends = self.arrays["ends"]

    def _ones_before(self, level: int, at: int) -> int:
        """Continuation bits set before position ``at`` of a level."""
        block = at // RANK_BITS
        bits = self.arrays[f"more{level}"][block * RANK_BITS // 8:(at + 7) // 8].tobytes()
        word = int.from_bytes(bits, "little") & ((1 << (at - block * RANK_BITS)) - 1)
        return int(self.arrays[f"ranks{level}"][block]) + word.bit_count()

    def token(self, at: int) -> int:
        """The id at one position."""
        return int(self.tokens(at, at + 1)[0])

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """The ids at positions ``start`` to ``stop`` (exclusive)."""
        out, places = np.zeros(stop - start, np.uint32), np.arange(stop - start)
        for level in range(self.levels):
            out[places] |= self.arrays[f"values{level}"][start:stop].astype(np.uint32) << np.uint32(8 * level)
            bits = np.unpackbits(self.arrays[f"more{level}"][start // 8:(stop + 7) // 8], bitorder="little")
            places = places[bits[start % 8:][:stop - start].astype(bool)]
            if not len(places):
                break
            start = self._ones_before(level, start)
            stop = start + len(places)
        return out

    def document(self, i: int) -> tuple[int, np.ndarray]:
        """Position of the first id of the file's i-th document, and its ids."""
        start = int(self.ends[i - 1]) if i else 0
        return start, self.tokens(start, int(self.ends[i]))


def _open(uri: str):
    """File system and path of an absolute path or URI."""
    return arrow_fs.FileSystem.from_uri(uri)


def write_tokens(docs: DataFrame, folder: str, tokenizer_path: str, file_tokens: int = 1 << 22,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encodes all texts, each followed by id 0, and writes them in ascending order of ``doc_id``.

    ``folder`` is a path or URI that every executor reaches. A file ends with the
    document that brings it to ``file_tokens`` ids. Returns the stored list of
    files in order: path, first_start (ids of all files before) and n_tokens. Only
    files of finished tasks are listed, so a repeated task does no harm. Null
    texts count as empty; document ids may be null (first), numbers or strings.
    """
    spark = docs.sparkSession
    ordered = (docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))

    def run(batches):
        encoder, end = library_encoder(tokenizer_path), END_ID.to_bytes(4, "little")
        task = TaskContext.get()
        held, doc_ids, done, count = [], [], 0, 0

        def store():
            target, path = _open(f"{folder}/ids-{task.partitionId():06d}-{task.taskAttemptId()}-{done:05d}.dac")
            ends = np.cumsum([len(h) // 4 for h in held])
            with target.open_output_stream(path) as out:
                out.write(file_bytes(doc_ids, ends, np.frombuffer(b"".join(held), "<u4")))
            name = f"{folder}/{path.rpartition('/')[2]}"
            return pa.RecordBatch.from_pydict({"partition": [task.partitionId()], "file": [done], "path": [name],
                                               "n_tokens": [int(ends[-1])]})

        for part in slices(batches):
            for doc, ids in zip(part.column("doc_id").to_pylist(), encoder.encode(texts(part, "text"))):
                held.append(ids + end)
                doc_ids.append(doc)
                count += len(ids) // 4 + 1
                if count >= file_tokens:
                    yield store()
                    held, doc_ids, done, count = [], [], done + 1, 0
        if held:
            yield store()

    target, path = _open(folder)
    target.create_dir(path, recursive=True)
    files = ordered.mapInArrow(run, "partition long, file long, path string, n_tokens long")
    files.write.parquet(f"{folder}/files")
    # The list has one short row per file, so one task can number it.
    before = Window.orderBy("partition", "file").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.parquet(f"{folder}/files").select(
        "path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first_start"), "n_tokens")


def read_digest(files: DataFrame, doc_id_type: str = "long") -> DataFrame:
    """Per document, read back from the files: ``start`` (ids of all documents
    before it), ``n_tokens`` and the CRC-32 of its ids as unsigned 32-bit integers."""
    def run(batches):
        for part in slices(batches, 1):
            target, path = _open(part.column("path")[0].as_py())
            with target.open_input_file(path) as source:
                stored = TokenFile(source.read_buffer())
            first, rows = part.column("first_start")[0].as_py(), []
            for i, doc in enumerate(stored.doc_ids):
                start, ids = stored.document(i)
                rows.append((doc, first + start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)],
                                             names=["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = files.repartition(max(1, files.count()))
    return spread.mapInArrow(run, f"doc_id {doc_id_type}, start long, n_tokens long, ids_crc32 long")


def stored_tokens_job(spark: SparkSession, root: str, tokenizer_path: str | None = None) -> DataFrame:
    """Writes the ids of all documents and returns what the files hold for each."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    files = write_tokens(docs, new_run_dir(spark, "token-files"), tokenizer_path or tokenizer_file(LIBRARY_FILE))
    return read_digest(files)
