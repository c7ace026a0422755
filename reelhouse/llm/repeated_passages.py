"""Removal of passages that occur more than once anywhere in a corpus.

Every string of ``length`` bytes holds one or more anchors: strings of
``anchor`` bytes whose hash is the least among those near them. Equal strings
hold equal anchors at equal places, so anchors gather all occurrences of a repeated
string without comparing documents. Where the bytes around an anchor differ
between its occurrences, these surroundings are sorted as one text: a suffix
array by induced sorting and its permuted common prefixes show which strings
occur twice. Surroundings that are equal as a whole need no sorting. The strings
around very frequent anchors are counted by hash instead, spread over all tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField

from reelhouse.llm.batches import slices, unused_names, with_columns
from reelhouse.llm.suffix_array import FIRST_BYTE, FIRST_MARK, SEPARATOR, permuted_prefixes, suffix_array
from reelhouse.session import new_run_dir

BASE = 0x9E3779B97F4A7C15
MARKS = 250  # symbols for the digits of an anchor's number
BLOCK_BYTES = 4_000_000
HOT_ANCHOR = 50_000  # occurrences up to which the surroundings of an anchor are sorted in one task
_LARGEST = np.uint64(2**64 - 1)


def _sliding(values: np.ndarray, width: int, combine: np.ufunc, fill) -> np.ndarray:
    """``combine`` over each run of ``width`` values."""
    rows = np.append(values, np.full(-len(values) % width, fill, values.dtype)).reshape(-1, width)
    before = combine.accumulate(rows, axis=1).ravel()
    after = combine.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return combine(after[:len(values) - width + 1], before[width - 1:len(values)])


class Hashes:
    """Hashes of all strings of a buffer in constant time each."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        powers = np.full(n + 1, BASE, np.uint64)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:n], out=self.sums[1:])
        self.back = np.full(n + 1, pow(BASE, -1, 2**64), np.uint64)
        self.back[0] = 1
        np.multiply.accumulate(self.back, out=self.back)

    def of(self, starts, stops) -> np.ndarray:
        """Hash of the bytes from each start to its stop."""
        h = (self.sums[stops] - self.sums[starts]) * self.back[starts]
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
        return h ^ (h >> np.uint64(31))


def anchors(texts: list[bytes], length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Anchors of all texts: text number, place, hash, and hash of the surroundings."""
    side = length - anchor
    sizes = np.array([len(t) for t in texts])
    texts, numbers = [t for t in texts if len(t) >= length], np.flatnonzero(sizes >= length)
    if not texts:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.int64))
    sizes = sizes[numbers]
    ends = np.cumsum(sizes)
    hashes = Hashes(np.frombuffer(b"".join(texts), np.uint8))
    starts = np.arange(ends[-1] - anchor + 1)
    values = hashes.of(starts, starts + anchor)
    text = np.repeat(np.arange(len(texts)), sizes)
    crossing = text[starts] != text[starts + anchor - 1]
    values[crossing] = _LARGEST
    least = _sliding(values, side + 1, np.minimum, _LARGEST)
    inside = text[:len(least)] == text[length - 1:]  # strings that lie within one text
    near = np.concatenate([np.zeros(side, np.uint64), np.where(inside, least, 0), np.zeros(side, np.uint64)])
    # A place is an anchor if its hash is the least of some string around it.
    mine = np.zeros(len(values), bool)
    for part in range(0, len(values), 1 << 22):  # ties included
        upto = min(part + (1 << 22), len(values))
        mine[part:upto] = _covers(values[part:upto], near[part:upto + side], side + 1)
    at = np.flatnonzero(mine & ~crossing)
    first = ends[text[at]] - sizes[text[at]]
    low = np.maximum(at - side, first)
    # At the edges of a text the surroundings are shorter, and equal only to those as short. The anchor's
    # place in them counts too: two anchors of a short text can both have the whole text around them.
    around = hashes.of(low, np.minimum(at + length, ends[text[at]])) + (at - low).astype(np.uint64) * np.uint64(BASE)
    return numbers[text[at]], at - first, values[at].view(np.int64), around.view(np.int64)


def _covers(values: np.ndarray, least: np.ndarray, width: int) -> np.ndarray:
    """Whether a value is among the ``width`` string minima around it; none is greater than the value."""
    return _sliding(least, width, np.maximum, 0) == values


def find_anchors(docs: DataFrame, length: int, anchor: int) -> DataFrame:
    """Anchors of all rows (``row``, ``data``) that recur, with what is known of their surroundings.

    ``whole``: equal surroundings exist elsewhere. ``sorts``: others exist that differ, and
    this row represents its own. Surroundings that recur within a batch are known at once, and all but
    one leave with a key of their own, so that no frequent anchor gathers in one task.
    """
    def run(batches):
        for part in slices(batches):
            rows = part.column("row").to_numpy()
            number, place, key, around = anchors([d or b"" for d in part.column("data").to_pylist()], length, anchor)
            order = np.lexsort((around, key))
            same = np.append(False, (np.diff(key[order]) == 0) & (np.diff(around[order]) == 0))
            again = np.zeros(len(order), bool)
            again[order] = same
            whole = np.zeros(len(order), bool)
            whole[order] = same | np.append(same[1:], False)
            mixed = (rows[number] * 31 + place) * np.int64(0x5851F42D4C957F2D)
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows[number]), pa.array(place.astype(np.int32)), pa.array(np.where(again, mixed, key)),
                 pa.array(np.where(again, mixed, around)), pa.array(whole)], names=["row", "place", "key", "around", "whole"])

    found = docs.mapInArrow(run, "row long, place int, key long, around long, whole boolean")
    of_key, equal = Window.partitionBy("key"), Window.partitionBy("key", "around")
    return found.select(
        "row", "place", "key", (F.col("whole") | (F.count("*").over(equal) > 1)).alias("whole"),
        ((F.min("around").over(of_key) != F.max("around").over(of_key))
         & (F.row_number().over(equal.orderBy("row", "place")) == 1)).alias("sorts"),
        (F.count("*").over(of_key) > HOT_ANCHOR).alias("hot")).where("whole or sorts")


def surroundings(marked: DataFrame, length: int, anchor: int) -> DataFrame:
    """Bytes before and after the anchors that need sorting, by ``key``."""
    side = length - anchor

    def run(batches):
        for part in slices(batches):
            out = {"key": [], "row": [], "place": [], "before": [], "after": []}
            for row, data, marks in zip(*(part.column(c).to_pylist() for c in ("row", "data", "marks"))):
                for mark in marks:
                    at = mark["place"]
                    for name, value in zip(out, (mark["key"], row, at, data[max(0, at - side):at], data[at + anchor:at + length])):
                        out[name].append(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(v, t) for v, t in zip(out.values(), (pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary()))],
                names=list(out))

    return marked.mapInArrow(run, "key long, row long, place int, before binary, after binary")


def frequent_spans(marked: DataFrame, length: int, anchor: int, folder: str) -> DataFrame:
    """Spans (``row``, ``start``, ``stop``) of strings around the given anchors that occur twice.

    Each string is known by its hash and the number of bytes before its anchor.
    Counts are partial before they are shuffled, so a string may be in any number of texts.
    """
    side = length - anchor

    def run(batches):
        for part in slices(batches):
            data, marks = part.column("data").to_pylist(), part.column("marks")
            sizes = np.array([len(d) for d in data], np.int64)
            ends, text = np.cumsum(sizes), np.repeat(np.arange(len(data)), marks.value_lengths().to_numpy())
            places, rows = marks.flatten().field("place").to_numpy(), part.column("row").to_numpy()
            hashes = Hashes(np.frombuffer(b"".join(data), np.uint8))
            for some in range(0, len(places), 1 << 14):
                place, of = places[some:some + (1 << 14)], text[some:some + (1 << 14)]
                start = place[:, None].astype(np.int64) - np.arange(side + 1)
                mark, back = np.nonzero((start >= 0) & (start + length <= sizes[of][:, None]))
                begin = (ends - sizes)[of[mark]] + start[mark, back]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.of(begin, begin + length).view(np.int64)), pa.array(back.astype(np.int32)),
                     pa.array(rows[of[mark]]), pa.array(place[mark])], names=["string", "back", "row", "place"])

    marked.mapInArrow(run, "string long, back int, row long, place int").write.parquet(f"{folder}/strings")
    strings = marked.sparkSession.read.parquet(f"{folder}/strings")
    twice = strings.groupBy("string", "back").agg(F.count("*").alias("n")).where("n > 1")
    # Strings around one anchor overlap in it, so together they cover one span.
    return strings.join(twice, ["string", "back"], "left_semi").groupBy("row", "place").agg(
        F.max("back").alias("most"), F.min("back").alias("least")).select(
        "row", (F.col("place") - F.col("most")).cast("long").alias("start"),
        (F.col("place") - F.col("least") + length).cast("long").alias("stop"))


def repeated_in_block(keys: np.ndarray, before: list[bytes], after: list[bytes], side: int) -> tuple[np.ndarray, np.ndarray]:
    """Strings that occur twice around equal anchors: row number and bytes before the anchor.

    In the sorted text each anchor is written as its number in three digits of
    their own symbols, so strings only match where their anchors do.
    """
    number = np.cumsum(np.append(0, np.diff(keys) != 0))
    digits = [(FIRST_MARK + number // MARKS**k % MARKS).astype(np.uint16) for k in (2, 1, 0)]
    left, right = np.array([len(b) for b in before]), np.array([len(a) for a in after])
    ends = np.cumsum(left + right + 4)
    text = np.zeros(ends[-1] + 1, np.uint16)
    text[:-1] = np.frombuffer(b"".join([x for b, a in zip(before, after) for x in (b, b"\0\0\0", a, b"\0")]), np.uint8)
    text[:-1] += FIRST_BYTE
    text[ends - 1] = SEPARATOR
    middle = ends - right - 4
    for k in range(3):
        text[middle + k] = digits[k]
    order = suffix_array(text, side + 3)
    room = np.repeat(ends - 1, left + right + 4) - np.arange(ends[-1])
    shared = permuted_prefixes(text, order, np.append(np.maximum(room, 0), 0)) >= side + 3
    twice = shared.copy()
    twice[order[:-1][shared[order[1:]]]] = True
    at = np.flatnonzero(twice)
    row = np.searchsorted(ends, at, side="right")
    back = middle[row] - at
    ok = (back >= 0) & (back <= side)
    return row[ok], back[ok]


def repeated_spans(context: DataFrame, length: int, anchor: int) -> DataFrame:
    """Spans (``row``, ``start``, ``stop``) of strings that occur twice."""
    side = length - anchor

    def run(batches):
        held, size, last = [], 0, None

        def solve():
            part = pa.Table.from_batches(held)
            column = lambda c: part.column(c).to_numpy()
            row, back = repeated_in_block(column("key"), part.column("before").to_pylist(), part.column("after").to_pylist(), side)
            start = column("place")[row].astype(np.int64) - back
            own = column("row")[row]
            first = np.append(True, (np.diff(own) != 0) | (np.diff(start) != 1) | (np.diff(row) != 0)) if len(row) else np.zeros(0, bool)
            final = np.append(first[1:], True) if len(row) else first
            return pa.RecordBatch.from_arrays([pa.array(own[first]), pa.array(start[first]), pa.array(start[final] + length)],
                                              names=["row", "start", "stop"])

        for part in slices(batches, 4096):
            keys = part.column("key").to_numpy()
            if size >= BLOCK_BYTES:  # cut where a new anchor begins
                cut = int(np.argmax(keys != last)) if (keys != last).any() else len(keys)
                held.append(part.slice(0, cut))
                part, keys = part.slice(cut), keys[cut:]
                if len(keys):
                    yield solve()
                    held, size = [], 0
            if len(keys):
                held.append(part)
                size, last = size + part.nbytes, keys[-1]
        if held:
            yield solve()

    return context.repartition("key").sortWithinPartitions("key").mapInArrow(run, "row long, start long, stop long")


def without_repeats(docs: DataFrame, length: int = 200, anchor: int = 128, text: str = "text", rest: str = "rest") -> DataFrame:
    """``docs`` without the bytes covered by strings of ``length`` bytes that start anywhere else too.

    Adds ``rest`` (the bytes that stay, joined), ``n_bytes``, ``n_removed`` and
    ``n_spans`` (maximal removed runs); existing columns of these names are
    replaced. Texts count as UTF-8, null as empty. All occurrences go,
    the first included, overlapping ones too; matches end with the text. Equal rows are copies of each other.
    """
    row_name, spans_name = unused_names(docs, 2)
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "repeated-passages")
    keyed = docs.withColumn(row_name, F.xxhash64(*(c for c, kind in docs.dtypes if "map<" not in kind)))
    data = F.coalesce(F.col(text), F.lit("")).cast("binary").alias("data")
    (find_anchors(keyed.select(F.col(row_name).alias("row"), data), length, anchor)
     .groupBy("row").agg(F.collect_set(F.struct("place", "key", "whole", "sorts", "hot")).alias("marks"))
     .write.parquet(f"{folder}/anchors"))
    marks = spark.read.parquet(f"{folder}/anchors")

    def marked(wanted) -> DataFrame:
        differ = marks.select("row", F.filter("marks", wanted).alias("marks")).where("size(marks) > 0")
        return keyed.select(F.col(row_name).alias("row"), data).join(differ, "row")

    frequent = lambda m: m["sorts"] & m["hot"]
    spans = repeated_spans(surroundings(marked(lambda m: m["sorts"] & ~m["hot"]), length, anchor), length, anchor)
    if not marks.where(F.exists("marks", frequent)).isEmpty():
        spans = spans.unionByName(frequent_spans(marked(frequent), length, anchor, folder))
    spans.groupBy("row").agg(F.collect_set(F.struct("start", "stop")).alias("spans")).write.parquet(f"{folder}/spans")
    side = length - anchor
    equal = F.transform(F.filter("marks", lambda m: m["whole"]), lambda m: F.struct(
        (m["place"] - side).cast("long").alias("start"), (m["place"] + length).cast("long").alias("stop")))
    none = F.array().cast("array<struct<start:bigint,stop:bigint>>")
    known = marks.select("row", equal.alias("equal")).join(spark.read.parquet(f"{folder}/spans"), "row", "full").select(
        F.col("row").alias(row_name), F.concat(F.coalesce("equal", none), F.coalesce("spans", none)).alias(spans_name))
    joined = keyed.join(known, row_name, "left").drop(row_name)

    def make():
        def compute(part):
            found = part.column(spans_name)
            ends = np.cumsum(found.value_lengths().fill_null(0).to_numpy())
            flat = found.flatten()
            starts, stops = (flat.field(name).to_numpy(zero_copy_only=False) for name in ("start", "stop"))
            out = []
            for whole, a, b in zip(part.column(text).to_pylist(), np.append(0, ends[:-1]), ends):
                whole = (whole or "").encode()
                order = np.argsort(starts[a:b], kind="stable")
                start = np.maximum(starts[a:b][order], 0)
                stop = np.maximum.accumulate(np.minimum(stops[a:b][order], len(whole)))
                first = np.append(True, start[1:] > stop[:-1])[:len(start)]  # begins a removed run
                start, stop = start[first].tolist(), stop[np.append(first[1:], True)[:len(stop)]].tolist()
                rest = b"".join([whole[i:j] for i, j in zip([0, *stop], [*start, len(whole)])])
                out.append((rest, len(whole), len(whole) - len(rest), len(start)))
            return [pa.array(c, t) for c, t in zip(zip(*out), (pa.binary(), pa.int64(), pa.int64(), pa.int64()))]

        return compute

    fields = [StructField(rest, BinaryType())] + [StructField(n, LongType()) for n in ("n_bytes", "n_removed", "n_spans")]
    return with_columns(joined, fields, make).drop(spans_name)


def repeated_bytes_job(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its bytes, those in repeated passages, their runs, and the digest of what stays."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return without_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("rest", 256).alias("kept_sha256"))
