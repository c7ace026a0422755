"""Near copies of documents by BagMinHash.

A text is a bag of shingles of five words. Every shingle has its own random
points in time, in a Poisson process for each level of its weight: the first
level holds weights up to one, each further level as much as all before. The first point that hits a
register, of all shingles up to their weights, is the register's value. Two
texts agree in a register with the probability of their weighted Jaccard
similarity. Points are drawn in order of time and only while they can still be first.

Texts that agree in a whole band of registers are compared exactly, by the
overlap of their bags. Equal texts go through all this as one.
"""

from __future__ import annotations

from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from reelhouse.llm.batches import slices
from reelhouse.llm.line_rules import words_of
from reelhouse.operators.graph import linked_components
from reelhouse.session import new_run_dir

SHINGLE = 5
BLOCK_TEXTS, BLOCK_SHINGLES = 1500, 1_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit numbers from distinct ones."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every shingle; a text of fewer than five words is one shingle.

    ``words`` are the word hashes of all texts, ``sizes`` the number of words of each.
    """
    text = np.repeat(np.arange(len(sizes)), sizes)
    start = np.cumsum(sizes) - sizes
    left = sizes[text] - (np.arange(len(words)) - start[text])
    first = (left >= SHINGLE) | ((np.arange(len(words)) == start[text]) & (sizes[text] < SHINGLE))
    at = np.flatnonzero(first)
    value = np.zeros(len(at), np.uint64)
    for k in range(SHINGLE):
        word = np.where(k < left[at], words[np.minimum(at + k, len(words) - 1)].view(np.uint64), np.uint64(k))
        value = mix(value * np.uint64(31) + word)
    return text[at], value


def signatures(text: np.ndarray, element: np.ndarray, weight: np.ndarray, texts: int, registers: int) -> np.ndarray:
    """BagMinHash values of ``texts`` bags given by distinct elements with whole weights."""
    levels = np.ceil(np.log2(weight)).astype(int) + 1
    row = np.repeat(np.arange(len(text)), levels)
    level = np.arange(len(row)) - np.repeat(np.cumsum(levels) - levels, levels)
    rate = np.where(level, 2.0 ** (level - 1), 1.0)
    low = np.where(level, rate, 0.0)
    text, weight = text[row], weight[row]
    key = mix(element[row] + level.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    out, time = np.full(texts * registers, np.inf), np.zeros(len(row))
    while len(key):
        key = mix(key + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log1p((key >> np.uint64(11)) * -(2.0**-53)) / rate
        spot = mix(key ^ np.uint64(0xD1B54A32D192ED03))
        register = (spot >> np.uint64(40)) % np.uint64(registers)
        within = low + rate * ((spot & np.uint64(0xFFFFFFFF)) * 2.0**-32) < weight
        np.minimum.at(out, (text * registers + register.astype(np.int64))[within], time[within])
        go = time < out.reshape(texts, registers).max(1)[text]
        key, time, rate, low, text, weight = (x[go] for x in (key, time, rate, low, text, weight))
    return out.reshape(texts, registers)


def _word_lists(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    sizes = column.value_lengths().fill_null(0).to_numpy()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64), sizes.astype(np.int64)


def band_keys(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    """``docs`` (with ``words``, hashes in order) with ``n``, the number of shingles, and ``bands``, a key for each band."""
    kept = [f for f in docs.schema.fields if f.name != "words"]
    schema = StructType(kept + [StructField("n", IntegerType()), StructField("bands", ArrayType(LongType()))])

    def run(batches):
        for part in slices(batches, 2048):
            text, value = shingles(*_word_lists(part.column("words")))
            order = np.lexsort((value, text))
            text, value = text[order], value[order]
            new = np.flatnonzero(np.append(True, (np.diff(text) != 0) | (value[1:] != value[:-1])) if len(text) else [])
            weight = np.diff(np.append(new, len(text)))
            found = signatures(text[new], value[new], weight.astype(float), part.num_rows, bands * rows)
            key = np.arange(bands, dtype=np.uint64) + np.zeros((part.num_rows, 1), np.uint64)
            for r in range(rows):
                key = mix(key * np.uint64(31) + found[:, r::rows].copy().view(np.uint64))
            n = np.bincount(text, minlength=part.num_rows)
            lists = pa.ListArray.from_arrays(
                pa.array(np.append(0, np.cumsum(np.where(n > 0, bands, 0))), pa.int32()), pa.array(key[n > 0].ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column(f.name) for f in kept] + [pa.array(n, pa.int32()), lists],
                                             names=schema.names)

    return docs.mapInArrow(run, schema)


def similar(bags: list[np.ndarray], threshold: float) -> np.ndarray:
    """For each bag (sorted shingles) the first of those it is linked to by similarities of ``threshold`` or more."""
    sizes = np.array([len(b) for b in bags])
    flat, owner = np.concatenate(bags).astype(np.uint64), np.repeat(np.arange(len(bags)), sizes)
    new = np.append(True, (flat[1:] != flat[:-1]) | (np.diff(owner) != 0))
    places = np.arange(len(flat))
    copy = places - np.maximum.accumulate(np.where(new, places, 0))  # equal shingles of a bag are numbered
    order = np.lexsort((copy, flat))
    value, copy, owner = flat[order], copy[order], owner[order]
    number = np.cumsum(np.append(0, (np.diff(copy) != 0) | (value[1:] != value[:-1])))
    held = np.bincount(number)[number] > 1
    owner, number = owner[held], np.unique(number[held], return_inverse=True)[1]
    shared = np.zeros((len(bags), len(bags)), np.float32)
    kinds = int(number.max(initial=-1)) + 1
    width = max(1, min(kinds, 8_000_000 // len(bags)))
    for start in range(0, kinds, width):
        a, b = np.searchsorted(number, [start, start + width])
        part = np.zeros((len(bags), width), np.float32)
        part[owner[a:b], number[a:b] - start] = 1
        shared += part @ part.T
    linked = shared >= threshold * (sizes[:, None] + sizes - shared) - 1e-3
    np.fill_diagonal(linked, True)
    label = np.arange(len(bags))
    while True:
        lower = np.where(linked, label, len(bags)).min(1)
        if (lower == label).all():
            return label
        label = lower


def bucket_links(members: DataFrame, threshold: float) -> DataFrame:
    """Links (``a``, ``b``) that join the similar texts of each bucket (``bucket``, ``i``, ``j``)."""
    def run(batches):
        def rows():
            for part in slices(batches, 1024):
                yield from zip(*(part.column(c).to_pylist() for c in ("bucket", "i", "j", "id", "bag")))

        found: list[tuple] = []
        for _, group in groupby(rows(), itemgetter(0, 1, 2)):
            ids, bags = zip(*((r[3], np.frombuffer(r[4], np.uint32)) for r in group))
            if len(ids) > 1:
                first = similar(list(bags), threshold)
                found += [(ids[i], ids[k]) for i, k in enumerate(first.tolist()) if i != k]
            if len(found) > 10_000:
                yield batch(found)
                found = []
        yield batch(found)

    kind = members.schema["id"].dataType
    from pyspark.sql.pandas.types import to_arrow_type
    batch = lambda found: pa.RecordBatch.from_arrays(
        [pa.array([f[k] for f in found], to_arrow_type(kind)) for k in (0, 1)], names=["a", "b"])
    return (members.repartition("bucket", "i", "j").sortWithinPartitions("bucket", "i", "j")
            .mapInArrow(run, StructType([StructField("a", kind), StructField("b", kind)])))


FILTER_BITS = 2 ** 27


def probably_in(rows: DataFrame, wanted: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` without most of those whose ``keys`` are not in ``wanted``; none of the others is lost.

    The keys of ``wanted`` set bits in a table of ``FILTER_BITS`` bits (16 MB), whatever their number.
    """
    slot = F.pmod(F.xxhash64(*keys), F.lit(FILTER_BITS))
    bits = wanted.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("_part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("_bits"))
    place = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring("_bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    return rows.join(F.broadcast(bits), F.bitmap_bucket_number(slot) == F.col("_part")).where(
        F.getbit(byte, (place % 8).cast("int")) == 1).drop("_part", "_bits")


def near_copy_classes(docs: DataFrame, threshold: float = 0.8, bands: int = 20, rows: int = 4,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` of every row with ``class_id``, the smallest id among its near copies, and ``class_size``.

    Near copies are linked by a weighted Jaccard similarity of ``threshold`` or more
    between their bags of five-word shingles; classes are what links connect. With
    20 bands of 4 registers, a pair at 0.8 is missed once in 38,000. A text without words (null, blank) is a
    class of its own; one of fewer than five words only equals the same words.
    Repeated rows are copies of each other. A row with a null id is a class of its own, with a null
    ``class_id``. Other columns are ignored.
    """
    nameless = docs.where(F.col(doc_id).isNull()).select(
        F.col(doc_id).alias("doc_id"), F.col(doc_id).alias("class_id"), F.lit(1).cast("long").alias("class_size"))
    docs = docs.where(F.col(doc_id).isNotNull())
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "near-copies")
    texts = docs.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("key"), F.col(text).alias("text"))
    words = F.transform(words_of(F.col("text")), lambda w: F.xxhash64(w)).alias("words")
    listed = texts.select("id", "key", words).withColumns({
        "k1": F.when(F.size("words") > 0, F.xxhash64("words")).otherwise(F.xxhash64("id")),
        "k2": F.when(F.size("words") > 0, F.xxhash64(F.lit(1), "words"))})
    band_keys(listed, bands, rows).write.parquet(f"{folder}/bands")
    signed = spark.read.parquet(f"{folder}/bands")
    different = signed.groupBy("k1", "k2").agg(
        F.min(F.struct("id", "key")).alias("row"), F.first("n").alias("n"), F.first("bands").alias("bands")
    ).select("k1", "k2", "row.id", "row.key", "n", "bands")
    spread = different.where("n > 0").select("id", "key", "n", F.explode("bands").alias("bucket"))
    buckets = spread.groupBy("bucket").agg(
        F.count("*").alias("texts"), F.sum("n").alias("n"), F.bit_xor(F.xxhash64("id", "key")).alias("who")
    ).where("texts > 1")
    # Bands in which the same texts meet need one comparison.
    buckets = buckets.groupBy("texts", "n", "who").agg(F.min("bucket").alias("bucket"))
    blocks = F.ceil(F.greatest(F.col("texts") / BLOCK_TEXTS, F.col("n") / BLOCK_SHINGLES)).cast("int").alias("blocks")
    (spread.select("id", "key", "bucket").join(buckets.select("bucket", blocks), "bucket")
     .groupBy("id", "key").agg(F.collect_list(F.struct("bucket", "blocks")).alias("buckets"))
     .write.parquet(f"{folder}/buckets"))
    # Every pair of blocks of a large bucket meets in a task of its own.
    own = F.pmod(F.xxhash64("id"), F.col("b.blocks")).cast("int")
    # Texts are split into words after the join: they take less room than hashes of their words.
    # Only texts that may have a partner are moved.
    partners = spark.read.parquet(f"{folder}/buckets")
    members = (with_bags(probably_in(texts, partners, ["id", "key"]).join(partners, ["id", "key"]).select("id", "buckets", words))
               .select("id", "bag", F.explode("buckets").alias("b"))
               .select("id", "bag", "b.bucket", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("b.blocks") - 1)).alias("other"))
               .select("id", "bag", "bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    bucket_links(members, threshold).distinct().write.parquet(f"{folder}/links")
    classes = linked_components(spark.read.parquet(f"{folder}/links"))
    merged = different.select("k1", "k2", "id").join(classes, F.col("id") == F.col("node"), "left").select(
        F.col("k1").alias("x1"), F.col("k2").alias("x2"), F.coalesce("component", "id").alias("class_id"))
    joined = signed.select("id", "k1", "k2").join(
        merged, (F.col("k1") == F.col("x1")) & F.col("k2").eqNullSafe(F.col("x2"))).select(F.col("id").alias("doc_id"), "class_id")
    sizes = joined.groupBy("class_id").agg(F.count("*").alias("class_size"))
    return joined.join(sizes, "class_id").select("doc_id", "class_id", "class_size").unionByName(nameless)


def with_bags(docs: DataFrame) -> DataFrame:
    """``docs`` with the sorted 32-bit shingle hashes of ``words`` as bytes in ``bag``."""
    from pyspark.sql.types import BinaryType

    kept = [f for f in docs.schema.fields if f.name in ("id", "buckets")]

    def run(batches):
        for part in slices(batches):
            text, value = shingles(*_word_lists(part.column("words")))
            value = (value >> np.uint64(32)).astype(np.uint32)
            order = np.lexsort((value, text))
            ends = np.cumsum(np.bincount(text, minlength=part.num_rows))[:-1]
            bags = [b.tobytes() for b in np.split(value[order], ends)]
            yield pa.RecordBatch.from_arrays([part.column(f.name) for f in kept] + [pa.array(bags, pa.binary())],
                                             names=[f.name for f in kept] + ["bag"])

    return docs.mapInArrow(run, StructType(kept + [StructField("bag", BinaryType())]))


def near_copies_job(spark: SparkSession, root: str) -> DataFrame:
    """The class of near copies of every document."""
    return near_copy_classes(spark.read.parquet(f"{root}/documents.parquet"))
