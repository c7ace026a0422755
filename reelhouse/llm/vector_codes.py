"""Vector compression: each part of a vector becomes the number of its nearest codebook entry.

Vectors are cut into parts of equal length, and each part position has its own codebook,
fitted by k-means. The nearest entry is found through a grid: all parts within one cell share
a remembered list of entries, without those that are farther from every point of the cell
than some other entry is from any. Only the entries of that list are compared exactly.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.vector_tree import matrix
from reelhouse.session import new_run_dir

CELL = 32
LARGEST = 2 ** 28
ROWS_AT_ONCE = 4096


def whole_vectors(vectors: DataFrame, scale: int, vector: str, others: dict[str, str]) -> DataFrame:
    """``v``, components as floor(scale * x) within +-LARGEST, and the columns ``others`` (source to new name).

    Rows whose vector is null, holds null or non-finite components or has another length than most are dropped.
    """
    finite = (F.size("x") > 0) & F.forall("x", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("x", lambda x: F.floor(F.greatest(F.least(x * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("long"))
    rows = vectors.select(*[F.col(c).alias(n) for c, n in others.items()], F.col(vector).cast("array<double>").alias("x")).where(finite)
    length = rows.groupBy(F.size("x").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("x") == (length["n"] if length else 0)).select(*others.values(), whole.alias("v"))


class CellIndex:
    """Finds the nearest entry (squared distance, ties to the lower number) of one codebook through remembered cells."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.numbers: dict[bytes, int] = {}
        self.lists: list[np.ndarray] = []

    def candidates(self, cells: np.ndarray) -> list[np.ndarray]:
        """For each cell the entries that no other entry beats everywhere in its box."""
        low = (cells * CELL)[:, None, :]
        high = low + CELL - 1
        below, above = low - self.entries, self.entries - high
        least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(2)
        most = (np.maximum(self.entries - low, high - self.entries) ** 2).sum(2)
        return [np.flatnonzero(row) for row in least <= most.min(1, keepdims=True)]

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry and squared distance from it, for each part."""
        cells, where = np.unique(parts // CELL, axis=0, return_inverse=True)
        keys = [c.tobytes() for c in cells]
        new = [i for i, key in enumerate(keys) if key not in self.numbers]
        if new:
            self.numbers.update({keys[i]: len(self.lists) + n for n, i in enumerate(new)})
            self.lists += self.candidates(cells[new])
        lists = [self.lists[self.numbers[key]] for key in keys]
        # Short lists repeat their last entry, which changes neither the nearest nor its number.
        width = max(map(len, lists))
        padded = np.array([np.pad(entries, (0, width - len(entries)), mode="edge") for entries in lists])[where.ravel()]
        apart = ((self.entries[padded] - parts[:, None, :]) ** 2).sum(2)
        best = apart.argmin(1)[:, None]
        return np.take_along_axis(padded, best, 1)[:, 0], np.take_along_axis(apart, best, 1)[:, 0]


def assign(codebooks: np.ndarray, batches):
    """For slices of the rows: the slice, its parts (row, position, component), their entries and squared distances."""
    books = [CellIndex(entries) for entries in codebooks]
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(first, ROWS_AT_ONCE)
            v = matrix(part["v"]).reshape(part.num_rows, len(books), -1)
            found = [book.nearest(v[:, i]) for i, book in enumerate(books)]
            yield part, v, np.stack([f[0] for f in found], 1), np.stack([f[1] for f in found], 1)


def refined(rows: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the means (rounded down) of the parts nearest to them; unused entries stay."""
    parts, entries, length = codebooks.shape

    def sums(batches):
        # One row for each entry that the task's parts use, whatever their number.
        total, count = np.zeros(codebooks.shape, np.int64), np.zeros((parts, entries), np.int64)
        for _, v, codes, _ in assign(codebooks, batches):
            at = (np.broadcast_to(np.arange(parts), codes.shape), codes)
            np.add.at(total, at, v)
            np.add.at(count, at, 1)
        part, entry = np.nonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(count[part, entry]), pa.array(
            total[part, entry].tolist(), pa.list_(pa.int64()))], names=["part", "entry", "n", "total"])

    means = rows.select("v").mapInArrow(sums, "part long, entry long, n long, total array<long>").groupBy("part", "entry").agg(
        F.sum("n").alias("n"), *[F.sum(F.get("total", F.lit(i))).alias(f"c{i}") for i in range(length)])
    out = codebooks.copy()
    for part, entry, n, *total in means.collect():  # one row for each codebook entry at most
        out[part, entry] = [t // n for t in total]
    return out


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256,
             vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (position, entry, component) to read them with.

    Columns: ``vec_id``; ``code``, two hex digits for each part; ``error``, the squared distances between the parts and their
    entries added up, in units of 1/scale; ``label_error``, the errors of all rows with an equal label, nulls being one.
    Codebooks start as the parts of the ``entries`` smallest ids (equal ids: the smaller vector), or of all rows if fewer.
    Dropped rows and large components: see ``whole_vectors``. Rows that share an id each have a code. Other columns are
    ignored. A vector length that ``parts`` does not divide is an error.
    """
    spark, folder = vectors.sparkSession, new_run_dir(vectors.sparkSession, "vector-codes")
    whole_vectors(vectors, scale, vector, {vec_id: "vec_id", label: "label"}).write.parquet(f"{folder}/whole")
    rows = spark.read.parquet(f"{folder}/whole")
    first = [r["v"] for r in rows.orderBy(F.col("vec_id").asc_nulls_last(), "v").select("vec_id", "v").limit(entries).collect()]
    if not first:
        return rows.selectExpr("vec_id", "'' as code", "0L as error", "0L as label_error"), np.zeros((parts, 0, 0), np.int64)
    if len(first[0]) % parts:
        raise ValueError(f"vectors of {len(first[0])} components cannot be cut into {parts} equal parts")
    codebooks = np.array(first, np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        codebooks = refined(rows, codebooks)

    def code(batches):
        for part, _, codes, apart in assign(codebooks, batches):
            text = [bytes(row).hex() for row in codes.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([part["vec_id"], part["label"], pa.array(text, pa.string()), pa.array(apart.sum(1))],
                                             names=["vec_id", "label", "code", "error"])

    kind = rows.schema["label"].dataType.simpleString()
    rows.mapInArrow(code, f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, label {kind}, code string, error long"
                    ).write.parquet(f"{folder}/codes")
    coded = spark.read.parquet(f"{folder}/codes")
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of"))).select("vec_id", "code", "error", "label_error"), codebooks


def vector_codes_job(spark: SparkSession, root: str) -> DataFrame:
    """Codes and errors of every vector, with a digest of the codebooks."""
    codes, codebooks = compress(spark.read.parquet(f"{root}/embeddings.parquet"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.withColumn("codebooks_sha256", F.lit(digest))
